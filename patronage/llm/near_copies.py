"""Near copies of documents by bottom-k sketches of their word shingles.

Every document keeps the ``SKETCH_SIZE`` smallest hashes of its shingles. Equal
sets of shingles are joined first, whatever their number, and one document
stands for each. Two similar documents retain many hashes in common, so they also
share one of their rarest: an inverted list leads from every hash to the
documents that have it among those, and passages that are common but make up
little of a document lead nowhere.

A list can be as long as the corpus, so its members are not all paired at once.
In every round they are compared with a few pivots of the list, the most central
documents, whose retained hashes are the most widely shared. Near copies of
one original meet it in the first round and are one component from then on.
Members of different components go on to the next round, with more pivots, until
every two members of a list are connected or have been compared. Before that, members
leave that have too many shingles of their own to be similar to any other. The sketch of
a pair's union estimates its similarity, and the full sets decide.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from patronage.llm.components import connected_components
from patronage.llm.shingles import BYTES_AT_ONCE, shingle_sets
from patronage.llm.tokens import runs_up_to
from patronage.sources.scratch import scratch_table

SIMILARITY_PERCENT = 75
SKETCH_SIZE = 64

#: Pivots of a list in the first round, and how many times more there are in each later one.
PIVOTS = 2
MORE_PIVOTS = 16

#: Up to so many ids (16 bytes each) are sent to every executor to pick out texts; more are joined by shuffle.
BROADCAST_IDS = 2_000_000

#: A pair goes on to the full comparison if its estimate is at most this far below the limit (over 5 standard errors).
ESTIMATE_SLACK = 0.3


def sketches(documents: DataFrame, size: int = SKETCH_SIZE) -> DataFrame:
    """``doc_id``, ``n_shingles``, ``set_id`` (a digest of the set, NULL without words) and the ``sketch``."""

    def sketched(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sets = shingle_sets(batch.column("text").to_pylist())
            digests = [hashlib.blake2b(s.tobytes(), digest_size=16).digest() if len(s) else None for s in sets]
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), pa.array([len(s) for s in sets], pa.int64()), pa.array(digests, pa.binary()),
                 pa.array([(s[:size] >> np.uint64(1)).view("i8") for s in sets], pa.list_(pa.int64()))],
                ["doc_id", "n_shingles", "set_id", "sketch"])

    return documents.select(F.col("doc_id").cast("long"), "text").mapInArrow(
        sketched, "doc_id long, n_shingles long, set_id binary, sketch array<long>")


def inverted_lists(nodes: DataFrame, percent: int) -> DataFrame:
    """The lists' members: ``value``, ``node``, its ``n_shingles``, ``centrality``, ``rest`` and ``found``.

    A promising pair has at least ``needed`` retained hashes in common. With all
    hashes in one order, the first common one has ``needed - 1`` others after it
    in both sketches, so the last ``needed - 1`` of a sketch need no lists. Rare
    hashes come first in that order. ``rest`` counts the node's hashes from
    ``value`` on: as many can be common if it is the first common one.
    ``found`` bounds how many of all its shingles another member has.
    """
    retained = nodes.select("node", "n_shingles", F.explode("sketch").alias("value"))
    lists = retained.groupBy("value").agg(F.count(F.lit(1)).alias("members")).where("members > 1")
    estimated = F.greatest(F.ceil((percent / 100 - ESTIMATE_SLACK) * F.least("n_shingles", F.lit(SKETCH_SIZE))), F.lit(1))
    whole = 100 * F.col("n_shingles") <= percent * SKETCH_SIZE  # the sketches of both are their full sets
    needed = F.when(whole, F.ceil(percent * F.col("n_shingles") / 100)).otherwise(estimated).cast("int")
    widely = F.sum((1000 * F.log("members")).cast("long"))
    shared = retained.join(lists, "value").groupBy("node", "n_shingles").agg(
        widely.alias("centrality"), F.sort_array(F.collect_list(F.struct("members", "value"))).alias("shared"))
    rarest = F.slice("shared", F.lit(1), F.greatest(F.size("shared") - needed + 1, F.lit(0)))
    central = F.shiftleft("centrality", 32) + F.pmod(F.hash("node"), F.lit(1 << 31))
    return shared.select("node", "n_shingles", central.alias("centrality"), F.size("shared").alias("size"),
                         F.posexplode(rarest["value"]).alias("position", "value")) \
        .select("node", "n_shingles", "centrality", "value", (F.col("size") - F.col("position")).alias("rest"), F.col("n_shingles").alias("found"))


def unsettled(entries: DataFrame, components: DataFrame) -> DataFrame:
    """``entries`` of lists whose members are not all connected, with their ``component`` and facts about the list.

    ``members`` counts them, ``central`` is the most central one and ``main`` its component.
    """
    labelled = entries.join(components.withColumnRenamed("component", "known"), "node", "left") \
        .select(*entries.columns, F.coalesce("known", "node").alias("component"))
    lists = labelled.groupBy("value").agg(
        F.count(F.lit(1)).alias("members"), F.max_by(F.struct("node", "component"), "centrality").alias("top"),
        F.min("component").alias("low"), F.max("component").alias("high")).where("low <> high")
    return labelled.join(lists.select("value", "members", F.col("top.node").alias("central"), F.col("top.component").alias("main")), "value")


def list_pivots(live: DataFrame, most: int) -> DataFrame:
    """``value`` and ``pivot`` (``node``, ``component`` and its bounds): up to ``most`` for each list.

    Two members of different components are never both in ``main``, so pivots
    are drawn from the others and the most central member. A list of up to
    ``most`` members has all of those as pivots.
    """
    group = F.when(F.col("members") <= most, F.col("node")).otherwise(F.pmod(F.hash("node"), F.lit(most)).cast("long"))
    return live.where("component <> main OR node = central").groupBy("value", group.alias("group")) \
        .agg(F.max_by(F.struct("node", "component", "n_shingles", "rest", "found"), "centrality").alias("pivot")).select("value", "pivot")


def enough_in_common(common: Column, size: Column, other_size: Column, percent: int) -> Column:
    """Whether ``common`` shingles make sets of these sizes similar: they are ``percent`` percent of the union or more."""
    return (100 + percent) * common >= percent * (size + other_size)


def enough_retained(common: Column, size: Column, other_size: Column, percent: int) -> Column:
    """Whether sets of these sizes may be similar if their sketches have at most ``common`` hashes in common.

    The sketch of the larger set holds its share of the intersection, give or take the slack; small sets are their own sketches.
    """
    large = F.greatest(size, other_size)
    expected = percent * (size + other_size) / ((100 + percent) * large)
    return F.when(large <= SKETCH_SIZE, enough_in_common(common, size, other_size, percent)) \
        .otherwise(common >= SKETCH_SIZE * (expected - ESTIMATE_SLACK))


def candidate_pairs(live: DataFrame, pivots: DataFrame, percent: int) -> DataFrame:
    """Distinct pairs (``a`` < ``b``) of a member and a pivot that are not connected and may be linked.

    A pair that this list rules out may still meet in the list of its first common hash.
    """
    sizes = F.col("n_shingles"), F.col("pivot.n_shingles")
    met = live.join(pivots, "value").where(F.col("component") != F.col("pivot.component")) \
        .where(enough_in_common(F.least("found", "pivot.found"), *sizes, percent)) \
        .where(enough_retained(F.least("rest", "pivot.rest"), *sizes, percent))
    return met.select(F.least("node", "pivot.node").alias("a"), F.greatest("node", "pivot.node").alias("b")).distinct()


def promising(pairs: DataFrame, nodes: DataFrame, percent: int, size: int = SKETCH_SIZE) -> DataFrame:
    """The pairs whose similarity, estimated on the sketch of their union, comes near the limit."""
    short = F.transform("sketch", lambda value: F.shiftright(value, 32).cast("int"))
    sides = [nodes.select(F.col("node").alias(s), short.alias(f"sketch_{s}")) for s in "ab"]
    sketched = pairs.join(sides[0], "a").join(sides[1], "b").withColumn(
        "union", F.slice(F.array_sort(F.array_union("sketch_a", "sketch_b")), 1, size))
    both = F.size(F.array_intersect(F.array_intersect("sketch_a", "sketch_b"), "union"))
    return sketched.where(both >= (percent / 100 - ESTIMATE_SLACK) * F.size("union")).select("a", "b")


def texts_of(nodes: DataFrame, documents: DataFrame) -> DataFrame:
    """``node`` and ``text`` of the documents that stand for ``nodes``."""
    involved = scratch_table(nodes.distinct())
    if involved.count() <= BROADCAST_IDS:
        involved = F.broadcast(involved)
    return scratch_table(documents.select(F.col("doc_id").cast("long").alias("node"), "text").join(involved, "node", "left_semi"))


def still_possible(live: DataFrame, documents: DataFrame, percent: int) -> DataFrame:
    """``live`` with ``found`` brought up to date, without members that cannot be linked with any other of their list.

    Links that are still to be found join two live nodes, so a shingle that only one of these has is in no intersection.
    """

    def shingled(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = batch.column("row").to_numpy()
            for part in runs_up_to(pc.fill_null(pc.binary_length(batch.column("text")), 0).to_pylist(), BYTES_AT_ONCE):
                sets = shingle_sets(batch.column("text")[part].to_pylist())
                yield pa.RecordBatch.from_arrays(
                    [pa.array(np.repeat(rows[part], [len(s) for s in sets])), pa.array(np.concatenate(sets).view("i8"))], ["row", "shingle"])

    texts = texts_of(live.select("node"), documents).withColumn("row", F.xxhash64("node", "text"))  # ids may be repeated
    own = texts.select("row", "text").mapInArrow(shingled, "row long, shingle long") \
        .groupBy("shingle").agg(F.min("row").alias("row"), F.max("row").alias("last")).where("row = last") \
        .groupBy("row").agg(F.count(F.lit(1)).alias("own"))
    least = texts.select("node", "row").join(own, "row", "left").groupBy("node").agg(F.min(F.coalesce("own", F.lit(0))).alias("own"))
    smallest = live.groupBy("value").agg(F.min("n_shingles").alias("smallest"))
    return live.join(least, "node").join(smallest, "value").withColumn("found", F.col("n_shingles") - F.col("own")) \
        .where(enough_in_common(F.col("found"), F.col("n_shingles"), F.col("smallest"), percent)).select(*live.columns)


def confirmed(pairs: DataFrame, documents: DataFrame, percent: int) -> DataFrame:
    """The pairs whose full shingle sets share at least ``percent`` percent of their union.

    Texts travel instead of their sets, which are larger.
    """

    def similar(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            keep = []
            sizes = pc.add(pc.binary_length(batch.column("text_a")), pc.binary_length(batch.column("text_b"))).to_pylist()
            for part in runs_up_to(sizes, BYTES_AT_ONCE):
                for a, b in zip(*(shingle_sets(batch.column(c)[part].to_pylist()) for c in ("text_a", "text_b"))):
                    both = len(np.intersect1d(a, b, assume_unique=True))
                    keep.append(100 * both >= percent * (len(a) + len(b) - both))
            yield batch.select(["a", "b"]).filter(pa.array(keep, pa.bool_()))

    texts = texts_of(pairs.select(F.explode(F.array("a", "b")).alias("node")), documents)
    sides = [texts.select(F.col("node").alias(s), F.col("text").alias(f"text_{s}")) for s in "ab"]
    return pairs.join(sides[0], "a").join(sides[1], "b").mapInArrow(similar, "a long, b long")


def linked_components(nodes: DataFrame, documents: DataFrame, percent: int) -> DataFrame:
    """``node`` and ``component`` of all nodes that are linked with another one."""
    entries = scratch_table(inverted_lists(nodes, percent))
    components = nodes.select("node", F.col("node").alias("component")).where("false")
    compared = components.toDF("a", "b")
    most = PIVOTS
    while True:
        live = scratch_table(unsettled(entries, components))
        if most > PIVOTS and not live.isEmpty():
            live = scratch_table(unsettled(still_possible(live, documents, percent).select(*entries.columns), components))
        if live.isEmpty():
            return components
        pivots = scratch_table(list_pivots(live, most))
        pairs = scratch_table(promising(candidate_pairs(live, pivots, percent), nodes, percent).join(compared, ["a", "b"], "left_anti"))
        links = confirmed(pairs, documents, percent)
        components = connected_components(links.union(components))
        compared = compared.union(pairs)
        entries = live.where(F.col("members") > most).select(*entries.columns) \
            .join(pivots.select("value", F.col("pivot.node").alias("node")), ["value", "node"], "left_anti").select(*entries.columns)
        most *= MORE_PIVOTS


def near_copies(documents: DataFrame, percent: int = SIMILARITY_PERCENT) -> DataFrame:
    """For every row its component of documents linked by similar shingle sets.

    Reads ``doc_id`` and ``text``. Two documents are linked if their sets share
    at least ``percent`` percent of their union; a text without words is linked
    with nothing. Returns ``doc_id``, ``n_shingles``, ``component_id`` (the
    smallest ``doc_id`` reachable) and ``kept``. Rows with one ``doc_id`` count as
    one document, linked if any of them is. Rows without a ``doc_id`` are linked
    with nothing and kept, with a NULL ``component_id``.
    """
    sketched = scratch_table(sketches(documents))
    known = sketched.where("doc_id IS NOT NULL AND set_id IS NOT NULL")
    nodes = scratch_table(known.groupBy("set_id").agg(
        F.min("doc_id").alias("node"), F.first("n_shingles").alias("n_shingles"), F.first("sketch").alias("sketch")))
    linked = linked_components(nodes, documents, percent)
    copies = known.select("doc_id", "set_id").join(nodes.select("set_id", "node"), "set_id") \
        .select(F.col("doc_id").alias("a"), F.col("node").alias("b"))
    components = connected_components(copies.union(linked))
    found = sketched.join(components.select(F.col("node").alias("doc_id"), "component"), "doc_id", "left")
    component = F.coalesce("component", "doc_id")
    return found.select("doc_id", "n_shingles", component.alias("component_id"),
                        component.eqNullSafe(F.col("doc_id")).alias("kept"))


def keep_one_of_each(documents: DataFrame, percent: int = SIMILARITY_PERCENT) -> DataFrame:
    """``documents`` without the rows that are near copies of a kept one, columns unchanged."""
    dropped = near_copies(documents, percent).where("NOT kept").select("doc_id").distinct()
    return documents.join(dropped, "doc_id", "left_anti").select(*documents.columns)


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """The stored documents with their near-copy components."""
    return near_copies(spark.read.parquet(f"{data_dir}/documents.parquet"))

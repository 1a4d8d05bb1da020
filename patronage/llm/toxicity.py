"""Toxic passages as maximum-scoring segments, and a document's toxicity from how unlikely they are by chance.

Words are cut into stems of five characters. A stem's score is its log-odds
between toxic and clean labelled texts under a Dirichlet prior that follows the
whole corpus, taken at the end of its confidence interval nearer to zero. A
linear-time scan finds every maximal segment of a text, however long.

The scores drift downwards in clean text, so the best segment of ``n`` stems
reaches ``s`` about ``chance * n * exp(-s)`` times by chance (an extreme-value law).
``chance`` is fitted on clean texts and says which passages are significant.
Their score per stem of the text becomes a probability through a logistic
curve. For both fits every labelled text is scored without its own counts.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from patronage.llm.shingles import mixed
from patronage.llm.tokens import runs_up_to
from patronage.sources.scratch import scratch_table

STEM_CHARACTERS = 5
STEM_BITS = 20  # stems are hashed to this many bits

PRIOR_STEMS = 1_000_000  # weight of the corpus frequencies in the log-odds
INTERVAL = 0.5  # half the confidence interval, in standard deviations
DRIFT = 0.1  # taken off every stem's score, so that a passage ends where nothing toxic follows for a while
CHANCE_STEMS = 250  # a passage is significant if chance gives at most one as good in that many stems
TOXIC_FROM = 0.3

#: Labelled documents that the scores are learned from, about; where there are more, a fixed random part of them.
LABELLED_DOCUMENTS = 500_000

#: Text that is worked on at a time, which bounds a task's memory; a longer text is taken alone.
CHARACTERS_AT_ONCE = 250_000

_PLANE = [chr(i) for i in range(0x10000)]
_LETTER = np.array([c.isalnum() for c in _PLANE])
_LOWER = np.array([ord(c.lower()) if len(c.lower()) == 1 else i for i, c in enumerate(_PLANE)], "u8")


def stems(texts: list[str]) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """For each text the hashed stems of its words and the character at which each begins."""
    for part in runs_up_to([len(t) for t in texts], CHARACTERS_AT_ONCE):
        data = np.frombuffer("\n".join([*texts[part], ""]).encode("utf-32-le", "surrogatepass"), "u4")
        low = data & 0xFFFF
        inside = np.where(data < 0x10000, _LETTER[low], True)
        places = np.flatnonzero(inside)
        breaks = np.diff(places, prepend=-2) > 1
        word = np.flatnonzero(breaks)
        within = np.arange(len(places)) - np.repeat(word, np.diff(np.append(word, len(places))))
        first = np.flatnonzero(within % STEM_CHARACTERS == 0)
        characters = np.where(data < 0x10000, _LOWER[low], data)[places]
        spread = mixed(characters + np.uint64(1)) * np.array([3, 5, 7, 11, 13], "u8")[within % STEM_CHARACTERS]
        hashes = np.add.reduceat(spread, first) if len(first) else np.zeros(0, "u8")
        hashes = (mixed(hashes + (within[first] > 0)) >> np.uint64(64 - STEM_BITS)).astype("int64")
        starts = np.cumsum([0, *(len(t) + 1 for t in texts[part])])
        cuts = np.searchsorted(places[first], starts)
        for i, (a, b) in enumerate(zip(cuts[:-1], cuts[1:])):
            yield hashes[a:b], places[first[a:b]] - starts[i]


def text_parts(texts: pa.Array) -> Iterator[slice]:
    """Slices of a batch's texts that are small enough to be worked on at once."""
    return runs_up_to(pc.fill_null(pc.binary_length(texts), 0).to_pylist(), CHARACTERS_AT_ONCE)


def add_stems(total: np.ndarray, texts: pa.Array, toxic: pa.Array) -> None:
    """Add the stems of ``texts`` to ``total``: those of all texts, of the toxic and of the clean ones."""
    marks = toxic.fill_null(2).to_numpy()
    for part in text_parts(texts):
        for mark, (found, _) in zip(marks[part].tolist(), stems([t or "" for t in texts[part].to_pylist()])):
            np.add.at(total[0], found, 1)
            if mark < 2:
                np.add.at(total[2 - mark], found, 1)


def count_stems(labelled: DataFrame) -> np.ndarray:
    """How often each stem occurs in all texts, in the toxic and in the clean ones (``toxic`` is 1, 0 or NULL)."""

    def counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((3, 1 << STEM_BITS), dtype="int64")
        for batch in batches:
            add_stems(total, batch.column("text"), batch.column("toxic"))
        used = np.flatnonzero(total[0])
        yield pa.RecordBatch.from_arrays([pa.array(c) for c in (used, *total[:, used])], ["stem", "seen", "toxic", "clean"])

    names = ["seen", "toxic", "clean"]
    rows = labelled.mapInArrow(counted, "stem long, seen long, toxic long, clean long").groupBy("stem") \
        .agg(*[F.sum(n).alias(n) for n in names]).toArrow()  # bounded by the number of hashed stems
    counts = np.zeros((3, 1 << STEM_BITS))
    counts[:, rows["stem"].to_numpy()] = [rows[n].to_numpy() for n in names]
    return counts


def log_odds(counts: np.ndarray, totals: np.ndarray) -> np.ndarray:
    """Score of stems from their ``counts`` and the ``totals`` over all stems, each seen, toxic and clean."""
    prior = PRIOR_STEMS * (counts[0] + 1) / (totals[0] + (1 << STEM_BITS))
    toxic, clean = counts[1] + prior, counts[2] + prior
    odds = np.log(toxic / (totals[1] + PRIOR_STEMS)) - np.log(clean / (totals[2] + PRIOR_STEMS))
    return np.sign(odds) * np.maximum(np.abs(odds) - INTERVAL * np.sqrt(1 / toxic + 1 / clean), 0)


def maximal_segments(scores: np.ndarray) -> list[tuple[int, int, float]]:
    """All maximal scoring segments as start, end and score, in linear time.

    A segment is maximal if no extension or part of it scores higher. Each
    positive score opens a candidate, which joins earlier ones as long as that
    raises its score; ``lower`` leads to the last candidate that began lower.
    """
    through = np.concatenate([[0.0], np.cumsum(scores)])
    found: list[tuple[int, int, float, float]] = []
    lower: list[int] = []
    for i in np.flatnonzero(scores > 0).tolist():
        start, left, right = i, through[i], through[i + 1]
        while True:
            j = len(found) - 1
            while j >= 0 and found[j][2] >= left:
                j = lower[j]
            if j < 0 or found[j][3] >= right:
                break
            start, left = found[j][0], found[j][2]
            del found[j:], lower[j:]
        found.append((start, i + 1, left, right))
        lower.append(j)
    return [(a, b, float(right - left)) for a, b, left, right in found]


@dataclass(frozen=True)
class ToxicityModel:
    """Stem counts and what scoring needs besides them."""

    counts: np.ndarray
    shift: float  #: added to every score, so that clean texts drift downwards
    chance: float = 1.0  #: of the extreme-value law
    intercept: float = 0.0
    slope: float = 0.0  #: of the toxic density


PASSAGES = "array<struct<start:int,end:int,score:double>>"


def find_passages(documents: DataFrame, model: ToxicityModel, own_label: bool = False) -> DataFrame:
    """``documents`` with ``n_stems`` and the maximal ``passages`` (characters from ``start`` to before ``end``).

    Reads ``row.text``, NULL counts as empty. With ``own_label`` the counts of a
    text are taken out of its class (``toxic``) before it is scored.
    """
    session = documents.sparkSession
    shared = session.sparkContext.broadcast((model.counts, model.shift))  # bounded by the number of hashed stems
    schema = T.StructType([*documents.schema.fields, T.StructField("n_stems", T.LongType()),
                           T.StructField("passages", T._parse_datatype_string(PASSAGES))])
    kind = pa.list_(pa.struct([("start", pa.int32()), ("end", pa.int32()), ("score", pa.float64())]))

    def small_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in text_parts(pc.struct_field(batch.column("row"), "text")):
                yield batch.slice(part.start, part.stop - part.start)

    def scored(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts, shift = shared.value
        totals = counts.sum(axis=1)
        scores = log_odds(counts, totals) + shift
        for batch in small_batches(batches):
            texts = [t or "" for t in pc.struct_field(batch.column("row"), "text").to_pylist()]
            labels = batch.column("toxic").to_pylist() if own_label else None
            sizes, passages = [], []
            for i, (text, (found, at)) in enumerate(zip(texts, stems(texts))):
                values = scores[found]
                if own_label:
                    used, where, n = np.unique(found, return_inverse=True, return_counts=True)
                    own = np.zeros((3, len(used)))
                    own[[0, 1 if labels[i] else 2]] = n
                    rest = counts[:, used] - own
                    values = (log_odds(rest, totals - own.sum(axis=1)) + shift)[where]
                sizes.append(len(found))
                ends = np.append(at[1:], len(text))
                passages.append([{"start": int(at[a]), "end": int(ends[b - 1]), "score": s}
                                 for a, b, s in maximal_segments(values)])
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(sizes, pa.int64()), pa.array(passages, kind)],
                                             [*batch.schema.names, "n_stems", "passages"])

    return documents.mapInArrow(scored, schema)


def significant_passages(chance: float) -> Column:
    """The passages that chance gives at most once in ``CHANCE_STEMS`` stems."""
    return F.filter("passages", lambda p: chance * CHANCE_STEMS * F.exp(-p["score"]) <= 1)


def toxic_density(chance: float) -> Column:
    """The score of all significant passages per stem of the text."""
    total = F.aggregate(significant_passages(chance), F.lit(0.0), lambda a, p: a + p["score"])
    return total / F.greatest("n_stems", F.lit(1))


def fit_toxicity(documents: DataFrame, labels: DataFrame) -> ToxicityModel:
    """Learn from the ``text`` of ``documents`` and the ``toxic`` marks (0 or 1) that ``labels`` gives to a ``doc_id``.

    Corpus frequencies come from all documents. A ``doc_id`` with several labels
    is toxic if one of them says so; NULL labels count for nothing. Without
    toxic or without clean examples every text gets the same probability.
    """
    known = labels.where("doc_id IS NOT NULL AND toxic IS NOT NULL")
    n = max(known.count(), 1)
    chosen = known.where(F.pmod(F.xxhash64("doc_id"), F.lit(n)) < LABELLED_DOCUMENTS) \
        .groupBy("doc_id").agg(F.max("toxic").cast("int").alias("toxic"))
    texts = documents.select("doc_id", "text")
    counts = count_stems(texts.join(F.broadcast(chosen), "doc_id", "left").select("text", "toxic"))
    totals = counts.sum(axis=1)
    prior = counts[2] + PRIOR_STEMS * (counts[0] + 1) / (totals[0] + (1 << STEM_BITS))
    shift = min(0.0, -float(np.log((prior * np.exp(log_odds(counts, totals))).sum() / prior.sum()))) - DRIFT
    model = ToxicityModel(counts, shift)

    labelled = texts.join(F.broadcast(chosen), "doc_id").select(F.struct("text").alias("row"), "toxic")
    scored = scratch_table(find_passages(labelled, model, own_label=True).select("toxic", "n_stems", "passages"))
    best = F.coalesce(F.array_max("passages.score"), F.lit(0.0))
    law = scored.agg(F.sum("toxic").alias("toxic"), F.count(F.lit(1)).alias("n"),
                     F.sum(F.when(F.col("toxic") == 0, F.col("n_stems") * F.exp(-best))).alias("expected")).first()
    if not law["toxic"] or law["toxic"] == law["n"]:
        return ToxicityModel(counts, shift, intercept=20.0 if law["toxic"] else -20.0)
    chance = (law["n"] - law["toxic"]) / max(law["expected"], 1.0)
    examples = VectorAssembler(inputCols=["density"], outputCol="features").transform(
        scored.select("toxic", toxic_density(chance).alias("density")))
    curve = LogisticRegression(labelCol="toxic", regParam=1e-3).fit(examples)
    return ToxicityModel(counts, shift, chance, float(curve.intercept), float(curve.coefficients[0]))


def score_toxicity(documents: DataFrame, model: ToxicityModel) -> DataFrame:
    """``documents`` as a struct ``row``, with ``passages`` (the significant ones) and ``score`` from 0 to 1.

    One output row per input row. An empty or NULL text has no passages and the
    score of a text in which nothing was found.
    """
    found = find_passages(documents.select(F.struct(*documents.columns).alias("row")), model)
    odds = F.lit(model.intercept) + model.slope * toxic_density(model.chance)
    return found.select("row", significant_passages(model.chance).alias("passages"), (1 / (1 + F.exp(-odds))).alias("score"))


def held_out(doc_id: str = "doc_id") -> Column:
    """Whether a document's label is set aside for evaluation: a quarter of them, by the checksum of ``doc_id``."""
    return F.coalesce(F.crc32(F.col(doc_id).cast("string").cast("binary")) % 4 == 2, F.lit(False))


def keep_civil(documents: DataFrame, labels: DataFrame) -> DataFrame:
    """``documents`` without the toxic ones, columns unchanged."""
    model = fit_toxicity(documents, labels.where(~held_out()))
    return score_toxicity(documents, model).where(F.col("score") < TOXIC_FROM).select("row.*")


def document_toxicity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Toxicity of every stored document, learned from the labels that are not held out."""
    documents = spark.read.parquet(f"{data_dir}/documents.parquet").select("doc_id", "text")
    model = fit_toxicity(documents, spark.read.parquet(f"{data_dir}/labels.parquet").where(~held_out()))
    return score_toxicity(documents, model).select(
        "row.doc_id", held_out("row.doc_id").alias("held_out"), "score", (F.col("score") >= TOXIC_FROM).cast("int").alias("predicted"),
        F.size("passages").alias("n_passages"))

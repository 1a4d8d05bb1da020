"""Quality rules for documents, with the record of each document's host taken into account.

Every rule is a column over the whole text, computed inside its row. The share
of failing documents is then estimated for every host. Hosts with few documents
say little about themselves, so their rates are pulled towards the corpus by a
beta prior whose strength is estimated from the spread of the host rates. A
host that is failing almost throughout takes its remaining documents with it.

Only built-in functions run here.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from patronage.sources.scratch import scratch_table

#: White space between words: space, tab, line feed, vertical tab, form feed and carriage return.
WHITE_SPACE = r"[\x20\x09-\x0D]+"


@dataclass(frozen=True)
class QualityRules:
    """Limits of the rules; a document beyond one of them fails."""

    min_words: int = 50
    max_repeated_words: float = 0.5  #: share of words in repeated three-word windows
    max_symbols: float = 0.1  #: of ``#*$%&|<>`` per word
    max_duplicate_lines: float = 0.5  #: share of lines equal to an earlier one
    max_host_failures: float = 0.9  #: shrunk share of failing documents


def add_text_counts(documents: DataFrame) -> DataFrame:
    """``documents`` as a struct ``row``, with ``text_counts`` of the whole text beside it.

    The counts: ``n_words``, ``word_chars``, ``n_symbols``, ``n_lines`` (lines
    with a word), ``n_dup_lines`` (those equal to an earlier one) and
    ``n_repeat_words`` (words in three-word windows found twice or more). A NULL
    text has none of them. Windows are compared by 64-bit hash; only where some
    occur twice are they sorted with their positions, which makes equal ones
    neighbours.
    """
    text = F.coalesce(F.col("row.text"), F.lit(""))
    words = documents.select(F.struct(*documents.columns).alias("row")).select(
        "row", F.filter(F.split(text, WHITE_SPACE), lambda w: w != "").alias("words"),
        F.filter(F.split(text, "\n"), lambda line: line.rlike(r"[^\x20\x09-\x0D]")).alias("lines"))
    windows = words.select("*", F.when(F.size("words") > 3, F.transform(
        F.sequence(F.lit(1), F.size("words") - 2),
        lambda i: F.xxhash64(F.get("words", i - 1), F.get("words", i), F.get("words", i + 1)))).alias("windows"))
    ordered = windows.select("*", F.when(
        F.size(F.array_distinct("windows")) < F.size("windows"),
        F.sort_array(F.transform("windows", lambda w, i: F.struct(w.alias("window"), i.alias("at"))))).alias("ordered"))

    def span(entry: Column) -> list[Column]:
        return [entry["at"], entry["at"] + 1, entry["at"] + 2]

    pairs = F.zip_with("ordered", F.slice("ordered", F.lit(2), F.size("ordered")),
                       lambda a, b: F.when(a["window"] == b["window"], F.array(*span(a), *span(b))))
    repeated = F.array_distinct(F.flatten(F.filter(pairs, lambda p: p.isNotNull())))
    counts = {
        "n_words": F.size("words"),
        "word_chars": F.length(F.array_join("words", "")),
        "n_symbols": F.length(F.regexp_replace(text, r"[^#*$%&|<>]+", "")),
        "n_lines": F.size("lines"),
        "n_dup_lines": F.size("lines") - F.size(F.array_distinct("lines")),
        "n_repeat_words": F.coalesce(F.when(F.col("ordered").isNotNull(), F.size(repeated)), F.lit(0)),
    }
    return ordered.select("row", F.struct(*[c.cast("long").alias(name) for name, c in counts.items()]).alias("counts"))


def failed_rules(rules: QualityRules) -> dict[str, Column]:
    """Whether a document with ``counts`` fails: the base rules, and any rule at all."""
    count = {n: F.col(f"counts.{n}") for n in ("n_words", "n_symbols", "n_lines", "n_dup_lines", "n_repeat_words")}
    base = (count["n_words"] < rules.min_words) | (count["n_repeat_words"] > rules.max_repeated_words * count["n_words"])
    more = (count["n_symbols"] > rules.max_symbols * count["n_words"]) \
        | (count["n_dup_lines"] > rules.max_duplicate_lines * count["n_lines"])
    return {"base_failed": base, "failed": base | more}


def host_rates(judged: DataFrame) -> DataFrame:
    """The shrunk failure rate of every ``host`` (a NULL host is one of its own).

    The prior is a beta distribution with the mean of the host rates; its
    strength is what their variance leaves after the part that chance explains
    (method of moments), at least one document and at most a thousand.
    """
    hosts = judged.groupBy("host").agg(F.count(F.lit(1)).alias("n"), F.sum(F.col("failed").cast("long")).alias("k"))
    rate = F.col("k") / F.col("n")
    moments = hosts.agg(F.sum("k").alias("k"), F.sum("n").alias("n"), F.coalesce(F.var_pop(rate), F.lit(0.0)).alias("v"),
                        F.avg(1 / F.col("n")).alias("chance")).first()
    mean = (moments["k"] or 0) / moments["n"] if moments["n"] else 0.0
    spread = mean * (1 - mean)
    excess = moments["v"] - spread * (moments["chance"] or 0)
    strength = min(max(spread / excess - 1, 1.0), 1000.0) if excess > 0 else 1000.0
    return hosts.select("host", ((F.col("k") + mean * strength) / (F.col("n") + strength)).alias("host_rate"))


def judge(counted: DataFrame, rules: QualityRules = QualityRules(), host: str = "source") -> DataFrame:
    """``counted`` (``row`` and ``counts``) with ``base_failed``, ``failed``, ``host_rate`` and ``kept``.

    One output row per input row, repeated and NULL rows included. A document
    is kept if it passes every rule and its host's shrunk failure rate is
    within the limit. ``counted`` is computed once and stored.
    """
    stored = scratch_table(counted)
    judged = stored.select("*", F.col(f"row.{host}").alias("host"),
                           *[c.alias(name) for name, c in failed_rules(rules).items()])
    known = host_rates(judged).withColumnRenamed("host", "known")
    return judged.join(known, F.col("host").eqNullSafe(F.col("known"))).select(
        "row", "counts", "base_failed", "failed", "host_rate",
        (~F.col("failed") & (F.col("host_rate") <= rules.max_host_failures)).alias("kept"))


def keep_good(documents: DataFrame, rules: QualityRules = QualityRules(), host: str = "source") -> DataFrame:
    """The rows of ``documents`` that pass their rules and their host's verdict, columns unchanged."""
    return judge(add_text_counts(documents), rules, host).where("kept").select("row.*")


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Counts and verdict for every stored document."""
    counted = add_text_counts(spark.read.parquet(f"{data_dir}/documents.parquet").select("doc_id", "text", "source"))
    light = counted.select(F.struct("row.doc_id", "row.source").alias("row"), "counts")
    return judge(light).select("row.doc_id", "counts.*", "base_failed", "host_rate", "kept").drop("n_lines")

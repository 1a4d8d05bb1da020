"""Model inputs: the frozen feature list, sanitising, the time split, targets, medians and scales.

Medians are exact and distributed: each feature's distinct values are ranked
with their counts, and the middle positions are found from running totals,
so no task ever holds a whole column.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.window import Window

from patronage.config import SplitParams
from patronage.functions.columns import finite_or_null, numeric_or_null
from patronage.operators.ranking import exact_median

#: Key, date and label columns that are never model inputs.
NON_FEATURES = ["cutoff_date", "CustomerID", "first_purchase_date_obs", "last_purchase_date_obs",
                "churn_label", "revenue_pred_window"]
#: Features left out because they nearly repeat a kept one.
REDUNDANT_FEATURES = ["txn_count_obs", "invoice_count_obs", "active_days_obs", "txn_count_90d",
                      "gross_revenue_obs", "net_revenue_90d", "return_revenue_obs"]
#: The ten model features, in order, on any panel with a non-missing cadence.
MODEL_FEATURES = ["net_revenue_obs", "avg_revenue_per_line_obs", "recency_days_obs", "tenure_days_obs",
                  "invoice_count_30d", "invoice_count_90d", "txn_count_30d", "net_revenue_30d",
                  "avg_days_between_invoices", "return_ratio_obs"]


class MissingFeatureError(KeyError):
    """A listed feature column is absent from the input."""


def temporal_split(panel: DataFrame, params: SplitParams = SplitParams()) -> DataFrame:
    """Each distinct cutoff with ``split``: the first ``floor(share * n)`` train, the rest test.

    The cutoffs are one row per grid date, a small list read on the driver.
    """
    cutoffs = sorted(r[0] for r in panel.select("cutoff_date").distinct().collect())
    if len(cutoffs) < 2:
        raise ValueError("the panel needs at least two cutoffs to split in time")
    n_train = int(params.train_share * len(cutoffs))
    rows = [(c, "train" if i < n_train else "test") for i, c in enumerate(cutoffs)]
    return panel.sparkSession.createDataFrame(rows, "cutoff_date date, split string")


def with_split(panel: DataFrame, split: DataFrame) -> DataFrame:
    """The panel with its cutoff's split; the split table has one row per cutoff and is broadcast."""
    return panel.join(F.broadcast(split), "cutoff_date", "inner")


def select_model_features(panel: DataFrame, training_rows: DataFrame) -> list[str]:
    """Numeric columns in panel order, less keys, labels and redundant features, and less any column
    missing in every training row."""
    numeric = [f.name for f in panel.schema.fields
               if isinstance(f.dataType, T.NumericType) and f.name not in NON_FEATURES + REDUNDANT_FEATURES]
    if not numeric:
        return []
    present = training_rows.agg(*[F.count(finite_or_null(c)).alias(c) for c in numeric]).first()
    return [c for c in numeric if present[c] and present[c] > 0]


def feature_list_frame(spark: SparkSession, features: list[str]) -> DataFrame:
    return spark.createDataFrame([(i + 1, f) for i, f in enumerate(features)], "position int, feature string")


def sanitize_features(panel: DataFrame, features: list[str], keep: list[str] | None = None) -> DataFrame:
    """Keys, then each listed feature as a finite double (unparsable, NaN and infinite values become NULL).

    Fails when a listed column is absent.
    """
    missing = [f for f in features if f not in panel.columns]
    if missing:
        raise MissingFeatureError(f"feature columns absent from the input: {missing}")
    keep = keep if keep is not None else ["cutoff_date", "CustomerID"]
    types = dict((f.name, f.dataType) for f in panel.schema.fields)

    def as_number(f):
        # numbers are cast directly; anything else is parsed, with unparsable values as NULL
        return finite_or_null(f) if isinstance(types[f], T.NumericType) else numeric_or_null(f)
    return panel.select(*keep, *[as_number(f).alias(f) for f in features])


def hurdle_targets(panel: DataFrame) -> DataFrame:
    """``spend_label`` (future revenue above 0) and ``log_revenue = ln(1 + revenue)`` for spenders."""
    spends = F.col("revenue_pred_window") > 0
    return panel.select(
        "cutoff_date", "CustomerID",
        spends.cast("int").alias("spend_label"),
        F.when(spends, F.log1p("revenue_pred_window")).alias("log_revenue"),
    )


def _long_values(rows: DataFrame, features: list[str]) -> DataFrame:
    stacked = rows.select(F.explode(F.array(*[
        F.struct(F.lit(f).alias("feature"), finite_or_null(f).alias("value")) for f in features])).alias("_kv"))
    return stacked.select("_kv.feature", "_kv.value").where(F.col("value").isNotNull())


def impute_medians(training_rows: DataFrame, features: list[str]) -> DataFrame:
    """Exact median per feature over non-missing training values (the mean of the two middle ones when even)."""
    spark = training_rows.sparkSession
    found = exact_median(_long_values(training_rows, features), "feature", "value")
    names = spark.createDataFrame([(f,) for f in features], "feature string")
    return names.join(found, "feature", "left")


def fill_missing(df: DataFrame, medians: dict[str, float | None]) -> DataFrame:
    """Replace missing feature values with the learned medians."""
    return df.withColumns({f: F.coalesce(finite_or_null(f), F.lit(m).cast("double")) for f, m in medians.items()})


def standardize(training_rows: DataFrame, medians: dict[str, float | None]) -> DataFrame:
    """Mean and population deviation (1 when 0) of each imputed feature over the training rows."""
    spark = training_rows.sparkSession
    filled = fill_missing(training_rows, medians)
    features = list(medians)
    row = filled.agg(*[F.avg(f).alias(f"m_{i}") for i, f in enumerate(features)],
                     *[F.stddev_pop(f).alias(f"s_{i}") for i, f in enumerate(features)]).first()
    rows = []
    for i, f in enumerate(features):
        scale = row[f"s_{i}"]
        rows.append((f, row[f"m_{i}"], 1.0 if scale is None or scale == 0 else scale))
    return spark.createDataFrame(rows, "feature string, mean double, scale double")


def missing_value_counts(panel: DataFrame, split: DataFrame, features: list[str]) -> DataFrame:
    """Missing (NULL or NaN) values per feature for the whole panel and for the training rows, ranked."""
    rows = with_split(panel, split)
    is_missing = {f: F.col(f).isNull() | F.isnan(F.col(f).cast("double")) for f in features}
    counts = rows.agg(
        *[F.count_if(is_missing[f]).alias(f"p_{i}") for i, f in enumerate(features)],
        *[F.count_if(is_missing[f] & (F.col("split") == "train")).alias(f"t_{i}") for i, f in enumerate(features)],
    )
    long = counts.select(F.explode(F.array(*(
        [F.struct(F.lit("panel").alias("scope"), F.lit(f).alias("feature"), F.col(f"p_{i}").alias("missing"))
         for i, f in enumerate(features)]
        + [F.struct(F.lit("train").alias("scope"), F.lit(f).alias("feature"), F.col(f"t_{i}").alias("missing"))
           for i, f in enumerate(features)]))).alias("_r")).select("_r.*")
    # at most two scopes times the feature count
    order = Window.partitionBy("scope").orderBy(F.col("missing").desc(), F.col("feature").asc())
    return long.withColumn("rank", F.row_number().over(order).cast("int")).where(F.col("rank") <= 10)


def correlated_features(panel: DataFrame, features: list[str], threshold: float = 0.85) -> DataFrame:
    """Feature pairs (in list order) whose absolute Pearson correlation on pairwise-complete rows exceeds ``threshold``."""
    clean = panel.select(*[finite_or_null(f).alias(f) for f in features])
    pairs = [(a, b) for i, a in enumerate(features) for b in features[i + 1:]]
    if not pairs:
        return panel.sparkSession.createDataFrame([], "feature_a string, feature_b string, abs_corr double")
    both = {p: F.col(p[0]).isNotNull() & F.col(p[1]).isNotNull() for p in pairs}
    aggs = []
    for i, (a, b) in enumerate(pairs):
        x = F.when(both[(a, b)], F.col(a))
        y = F.when(both[(a, b)], F.col(b))
        aggs.append(finite_or_null(F.corr(x, y)).alias(f"c_{i}"))
    row = clean.agg(*aggs)
    long = row.select(F.explode(F.array(*[
        F.struct(F.lit(a).alias("feature_a"), F.lit(b).alias("feature_b"), F.col(f"c_{i}").alias("r"))
        for i, (a, b) in enumerate(pairs)])).alias("_p")).select("_p.*")
    return long.where(F.abs("r") > threshold).select("feature_a", "feature_b", F.round(F.abs("r"), 3).alias("abs_corr"))


def cutoff_dates(split: DataFrame, which: str) -> list[dt.date]:
    return sorted(r[0] for r in split.where(F.col("split") == which).select("cutoff_date").collect())

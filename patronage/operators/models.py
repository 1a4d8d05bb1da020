"""Churn, spend and revenue models on Spark MLlib, as saved ``PipelineModel`` objects.

* Logistic models (baseline churn, spend): median imputation and
  standardisation frozen into a ``SQLTransformer``, then L2 logistic
  regression. Minimising ``½‖w‖² + C Σ logloss`` is the same as MLlib's
  ``(1/n) Σ logloss + λ ½‖w‖²`` with ``λ = 1 / (C n)``; the intercept is not
  penalised and MLlib's own standardisation is off, so the optimum is the
  unique one on the prepared features.
* Boosted churn model: gradient-boosted trees with log loss. MLlib trees take
  no missing values, so a missing feature becomes a sentinel below every
  real value and a split can isolate it.
* Calibrated churn model: three folds stratified by label; per fold a boosted
  model on the other two folds and a sigmoid fitted on its held-out scores;
  probabilities are averaged.
* Revenue model: boosted regression trees on ``log1p`` revenue of spenders,
  predicting ``max(expm1(ŷ), 0)``.
"""

from __future__ import annotations

import json
from concurrent.futures import ThreadPoolExecutor

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import GBTClassifier, LogisticRegression
from pyspark.ml.feature import SQLTransformer, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.ml.regression import GBTRegressor
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from patronage.config import BoostingParams
from patronage.operators.ranking import running_total

#: Stand-in for a missing feature value in tree models; below every real feature value.
MISSING_SENTINEL = -1.0e300


def _finite_sql(f: str) -> str:
    v = f"CAST(`{f}` AS DOUBLE)"
    return f"CASE WHEN isnan({v}) OR abs({v}) = double('infinity') THEN NULL ELSE {v} END"


def prepared_sql(features: list[str], medians: dict, means: dict | None = None, scales: dict | None = None,
                 prefix: str = "m") -> str:
    """``SQLTransformer`` statement adding ``<prefix>_x<i>``: each feature made finite, imputed and scaled."""
    cols = []
    for i, f in enumerate(features):
        med = medians.get(f)
        expr = f"coalesce({_finite_sql(f)}, {repr(float(med)) if med is not None else 'CAST(NULL AS DOUBLE)'})"
        if means is not None and scales is not None:
            expr = f"(({expr}) - {repr(float(means[f]))}) / {repr(float(scales[f]))}"
        cols.append(f"{expr} AS {prefix}_x{i}")
    return f"SELECT *, {', '.join(cols)} FROM __THIS__"


def sentinel_sql(features: list[str], prefix: str = "m") -> str:
    """``SQLTransformer`` statement adding ``<prefix>_x<i>`` with missing values as the sentinel."""
    cols = [f"coalesce({_finite_sql(f)}, {MISSING_SENTINEL!r}) AS {prefix}_x{i}" for i, f in enumerate(features)]
    return f"SELECT *, {', '.join(cols)} FROM __THIS__"


def _assembler(features: list[str], prefix: str) -> VectorAssembler:
    return VectorAssembler(inputCols=[f"{prefix}_x{i}" for i in range(len(features))],
                           outputCol=f"{prefix}_features", handleInvalid="keep")


def _out_cols(prefix: str) -> dict:
    return {"featuresCol": f"{prefix}_features", "predictionCol": f"{prefix}_prediction"}


def _fit(stages: list, train: DataFrame) -> PipelineModel:
    """Fit a pipeline that ends in a logistic regression, and let go of the summary of its training.

    The summary refers to the session. Tasks get it along with the model, which
    fails once the session has observed a metric of any query.
    """
    model = Pipeline(stages=stages).fit(train)
    model.stages[-1]._java_obj.setSummary(train.sparkSession._jvm.scala.Option.empty())
    return model


def fit_logistic(train: DataFrame, features: list[str], label: str, medians: dict, means: dict, scales: dict,
                 c: float = 1.0, prefix: str = "lr") -> PipelineModel:
    """L2 logistic regression on imputed, standardised features (the unique optimum for ``C = c``)."""
    n = train.count()
    lr = LogisticRegression(labelCol=label, regParam=1.0 / (c * n), elasticNetParam=0.0, standardization=False,
                            fitIntercept=True, maxIter=1000, tol=1e-12, family="binomial",
                            probabilityCol=f"{prefix}_probability", rawPredictionCol=f"{prefix}_raw",
                            **_out_cols(prefix))
    stages = [SQLTransformer(statement=prepared_sql(features, medians, means, scales, prefix)),
              _assembler(features, prefix), lr]
    return _fit(stages, train)


def boosted_classifier(params: BoostingParams, label: str, prefix: str) -> GBTClassifier:
    gbt = GBTClassifier(labelCol=label, maxIter=params.max_iter, maxDepth=params.max_depth,
                        stepSize=params.step_size, subsamplingRate=params.subsampling_rate,
                        featureSubsetStrategy=params.feature_subset, maxBins=params.max_bins,
                        minInstancesPerNode=params.min_instances_per_node, seed=params.seed,
                        lossType="logistic", checkpointInterval=10, **_out_cols(prefix))
    return gbt.setProbabilityCol(f"{prefix}_probability").setRawPredictionCol(f"{prefix}_raw")


def fit_boosted_classifier(train: DataFrame, features: list[str], label: str, params: BoostingParams,
                           prefix: str = "gbt") -> PipelineModel:
    """Boosted trees with log loss; missing values reach the trees as the sentinel."""
    stages = [SQLTransformer(statement=sentinel_sql(features, prefix)), _assembler(features, prefix),
              boosted_classifier(params, label, prefix)]
    return Pipeline(stages=stages).fit(train)


def fit_boosted_regressor(train: DataFrame, features: list[str], label: str, medians: dict,
                          params: BoostingParams, prefix: str = "rev") -> PipelineModel:
    """Boosted regression trees on imputed features (medians of the training spenders)."""
    gbt = GBTRegressor(labelCol=label, maxIter=params.max_iter, maxDepth=params.max_depth,
                       stepSize=params.step_size, subsamplingRate=params.subsampling_rate,
                       featureSubsetStrategy=params.feature_subset, maxBins=params.max_bins,
                       minInstancesPerNode=params.min_instances_per_node, seed=params.seed,
                       checkpointInterval=10, **_out_cols(prefix))
    stages = [SQLTransformer(statement=prepared_sql(features, medians, prefix=prefix)),
              _assembler(features, prefix), gbt]
    return Pipeline(stages=stages).fit(train)


def probability(prefix: str) -> F.Column:
    """Probability of the positive class from a classifier's probability vector."""
    return vector_to_array(F.col(f"{prefix}_probability"))[1]


def score(model: PipelineModel, df: DataFrame, prefix: str, out: str, keep: list[str]) -> DataFrame:
    """Apply a classifier pipeline and keep ``keep`` plus its positive-class probability as ``out``."""
    return model.transform(df).select(*keep, probability(prefix).alias(out))


def score_revenue(model: PipelineModel, df: DataFrame, out: str, keep: list[str], prefix: str = "rev") -> DataFrame:
    """Apply the revenue pipeline: ``max(expm1(ŷ), 0)`` as ``out``."""
    return model.transform(df).select(*keep, F.greatest(F.expm1(f"{prefix}_prediction"), F.lit(0.0)).alias(out))


def stratified_folds(train: DataFrame, label: str, folds: int = 3, seed: int = 42) -> DataFrame:
    """Add ``fold``: rows of each label, in a seeded hash order, dealt round-robin into ``folds`` folds.

    Positions come from a global running count, so every fold gets its share
    of each label without gathering a label's rows in one task.
    """
    keyed = train.withColumn("_h", F.xxhash64(F.lit(seed), "cutoff_date", "CustomerID"))
    numbered, _ = running_total(keyed, [(label, True), ("_h", True), ("cutoff_date", True), ("CustomerID", True)],
                                out="_pos")
    return numbered.withColumn("fold", F.pmod(F.col("_pos"), F.lit(folds)).cast("int")).drop("_h", "_pos")


class CalibratedChurnModel:
    """Per-fold boosted models with Platt sigmoids; the calibrated probability is their mean."""

    def __init__(self, folds: list[tuple[PipelineModel, PipelineModel]]):
        self.folds = folds

    def transform(self, df: DataFrame, keep: list[str], out: str = "churn_prob_calibrated") -> DataFrame:
        scored = df
        outs = []
        for i, (booster, sigmoid) in enumerate(self.folds):
            raw = booster.transform(scored).withColumn(f"_s{i}", probability(f"cal{i}"))
            raw = raw.drop(f"cal{i}_features", f"cal{i}_raw", f"cal{i}_probability", f"cal{i}_prediction",
                           *[c for c in raw.columns if c.startswith(f"cal{i}_x")])
            scored = sigmoid.transform(raw).withColumn(f"_p{i}", probability(f"sig{i}"))
            scored = scored.drop(f"sig{i}_features", f"sig{i}_raw", f"sig{i}_probability", f"sig{i}_prediction")
            outs.append(f"_p{i}")
        mean = sum((F.col(o) for o in outs[1:]), F.col(outs[0])) / float(len(outs))
        return scored.select(*keep, mean.alias(out))

    def save(self, path: str) -> None:
        for i, (booster, sigmoid) in enumerate(self.folds):
            booster.write().overwrite().save(f"{path}/fold{i}/booster")
            sigmoid.write().overwrite().save(f"{path}/fold{i}/sigmoid")

    @classmethod
    def load(cls, path: str, folds: int = 3) -> "CalibratedChurnModel":
        return cls([(PipelineModel.load(f"{path}/fold{i}/booster"), PipelineModel.load(f"{path}/fold{i}/sigmoid"))
                    for i in range(folds)])


def fit_calibrated(train: DataFrame, features: list[str], label: str, params: BoostingParams,
                   folds: int = 3) -> CalibratedChurnModel:
    """Three-fold Platt calibration of the boosted churn model."""
    with_folds = stratified_folds(train, label, folds, params.seed).persist()

    def fit_fold(i: int) -> tuple[PipelineModel, PipelineModel]:
        fit_rows = with_folds.where(F.col("fold") != i)
        held = with_folds.where(F.col("fold") == i)
        booster = fit_boosted_classifier(fit_rows, features, label, params, prefix=f"cal{i}")
        held_scores = booster.transform(held).select(label, probability(f"cal{i}").alias(f"_s{i}"))
        sigmoid = _fit([
            VectorAssembler(inputCols=[f"_s{i}"], outputCol=f"sig{i}_features"),
            LogisticRegression(labelCol=label, regParam=0.0, maxIter=200, tol=1e-10,
                               probabilityCol=f"sig{i}_probability", rawPredictionCol=f"sig{i}_raw",
                               featuresCol=f"sig{i}_features", predictionCol=f"sig{i}_prediction"),
        ], held_scores)
        return booster, sigmoid

    # the folds are independent; boosting runs one small job after another, so the folds' jobs share the cluster
    with ThreadPoolExecutor(max_workers=folds) as pool:
        fitted = list(pool.map(fit_fold, range(folds)))
    with_folds.unpersist()
    return CalibratedChurnModel(fitted)


def save_feature_list(spark: SparkSession, features: list[str], path: str) -> None:
    """Store the ordered feature list beside the models, replacing an earlier one."""
    spark.createDataFrame([(json.dumps(features),)], "features string").coalesce(1) \
        .write.mode("overwrite").json(path)


def load_feature_list(spark: SparkSession, path: str) -> list[str]:
    return json.loads(spark.read.json(path).first()["features"])


def classifier_stage(model: PipelineModel):
    return model.stages[-1]

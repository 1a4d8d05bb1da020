"""Model jobs: preparation, training, evaluation, explanation and scoring of the panel.

Every job starts from the stored point-in-time panel and its time split: the
earliest 80% of cutoffs train, the rest test. Fitted models are saved in the
workspace with a fingerprint of their inputs, so the jobs that share a model
(scores, importances, explanations) fit it once and reload it afterwards.
"""

from __future__ import annotations

import hashlib
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass
from functools import reduce

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from patronage.config import ModelParams, SplitParams, WindowParams
from patronage.functions.columns import finite_or_null
from patronage.operators import explain as shap
from patronage.operators import metrics, models, preparation as prep
from patronage.operators import predictions as pred
from patronage.operators.features import KEY
from patronage.plans import snapshots
from patronage.plans.campaigns import run_decision_report
from patronage.operators.targeting import rank_snapshot
from patronage.session import source_path
from patronage.sources.scratch import scratch_folder, scratch_table
from patronage.sources.store import exists, input_signature, read_stored, store

CHURN_SCORES_TABLE = "predictions_churn"
TRAINING_RUN_TABLE = "training_run"
MODEL_STORE_TABLE = "predictions_customer_model"
MODEL_LATEST_VIEW = "predictions_customer_model_latest"


@dataclass
class ModelingData:
    data_dir: str
    panel: DataFrame
    split: DataFrame
    rows: DataFrame
    train: DataFrame
    test: DataFrame
    features: list[str]
    fingerprint: str


def modeling_data(spark: SparkSession, data_dir: str, windows: WindowParams = WindowParams(),
                  split: SplitParams = SplitParams()) -> ModelingData:
    """Build and store the panel, split its cutoffs in time and fix the feature list."""
    panel = snapshots.current_panel(spark, data_dir, windows)
    split_df = prep.temporal_split(panel, split)
    rows = prep.with_split(panel, split_df)
    train = rows.where(F.col("split") == "train")
    test = rows.where(F.col("split") == "test")
    features = prep.select_model_features(panel, train)
    fingerprint = input_signature(spark, [f"{data_dir}/invoice_lines.parquet"], windows, split, features)
    return ModelingData(data_dir, panel, split_df, rows, train, test, features, fingerprint)


def _cached(spark: SparkSession, name: str, data: ModelingData, parameters: object, fit, save, load):
    """The model fitted on these rows with these parameters, from its own folder if it was saved there before."""
    key = hashlib.sha256(f"{data.fingerprint} {parameters}".encode()).hexdigest()[:16]
    path = source_path(spark, data.data_dir, f"models/{name}/{key}")
    if exists(spark, f"{path}/complete"):
        return load(f"{path}/model")
    model = fit()
    save(model, f"{path}/model")
    spark.range(1).write.mode("overwrite").parquet(f"{path}/complete")
    return model


def _pipeline_cached(spark, name, data, parameters, fit) -> PipelineModel:
    return _cached(spark, name, data, parameters, fit, lambda m, p: m.write().overwrite().save(p), PipelineModel.load)


# ---- preparation -----------------------------------------------------------------------------------------

def medians_of(rows: DataFrame, features: list[str]) -> dict:
    return {r["feature"]: r["median"] for r in prep.impute_medians(rows, features).collect()}


_TRAINING_SCALES: dict[str, tuple[dict, dict, dict]] = {}


def training_scales(data: ModelingData) -> tuple[dict, dict, dict]:
    """Medians, means and scales of the training rows, shared by both logistic models (they ignore the label)."""
    if data.fingerprint not in _TRAINING_SCALES:
        medians = medians_of(data.train, data.features)
        _TRAINING_SCALES[data.fingerprint] = (medians, *scales_of(data.train, medians))
    return _TRAINING_SCALES[data.fingerprint]


def scales_of(rows: DataFrame, medians: dict) -> tuple[dict, dict]:
    table = prep.standardize(rows, medians).collect()
    return {r["feature"]: r["mean"] for r in table}, {r["feature"]: r["scale"] for r in table}


def select_model_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ordered feature list, stored with the models."""
    data = modeling_data(spark, data_dir)
    models.save_feature_list(spark, data.features, source_path(spark, data.data_dir, "models/feature_list"))
    return prep.feature_list_frame(spark, data.features)


def sanitize_features(spark: SparkSession, data_dir: str) -> DataFrame:
    data = modeling_data(spark, data_dir)
    return prep.sanitize_features(data.panel, data.features)


def temporal_split(spark: SparkSession, data_dir: str) -> DataFrame:
    return prep.temporal_split(snapshots.current_panel(spark, data_dir))


def hurdle_targets(spark: SparkSession, data_dir: str) -> DataFrame:
    return prep.hurdle_targets(snapshots.current_panel(spark, data_dir))


def impute_median(spark: SparkSession, data_dir: str) -> DataFrame:
    data = modeling_data(spark, data_dir)
    return prep.impute_medians(data.train, data.features)


def standardize(spark: SparkSession, data_dir: str) -> DataFrame:
    data = modeling_data(spark, data_dir)
    return prep.standardize(data.train, medians_of(data.train, data.features))


def missing_value_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    data = modeling_data(spark, data_dir)
    return prep.missing_value_counts(data.panel, data.split, prep.MODEL_FEATURES)


def correlated_features(spark: SparkSession, data_dir: str) -> DataFrame:
    return prep.correlated_features(snapshots.current_panel(spark, data_dir), prep.MODEL_FEATURES)


# ---- stand-in scores for the evaluation operators -----------------------------------------------------------

def _stand_in(data: ModelingData) -> DataFrame:
    """Test rows with the stand-in churn score ``recency / (recency + 60)`` and its backtest risk score."""
    churn = F.col("recency_days_obs").cast("double") / (F.col("recency_days_obs").cast("double") + F.lit(60.0))
    return data.test.withColumn("churn_prob", churn).withColumn(
        "risk_score", F.col("churn_prob") * F.col("revenue_pred_window"))


def roc_auc(spark: SparkSession, data_dir: str) -> DataFrame:
    return metrics.roc_auc(_stand_in(modeling_data(spark, data_dir)), "churn_prob", "churn_label")


def average_precision(spark: SparkSession, data_dir: str) -> DataFrame:
    return metrics.average_precision(_stand_in(modeling_data(spark, data_dir)), "churn_prob", "churn_label")


def regression_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    data = modeling_data(spark, data_dir)
    rows = data.test.where(F.col("revenue_pred_window") > 0).withColumn(
        "prediction", F.col("gross_revenue_obs") / 2.0)
    return metrics.regression_metrics(rows, "prediction", "revenue_pred_window")


def revenue_capture(spark: SparkSession, data_dir: str) -> DataFrame:
    return metrics.revenue_capture(_stand_in(modeling_data(spark, data_dir)),
                                   {"churn_prob": "churn_prob", "risk_score": "risk_score"})


def retention_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    summary, targeted = metrics.retention_backtest(_stand_in(modeling_data(spark, data_dir)))
    store(spark, targeted, "retention_backtest_targets", data_dir)
    return summary


# ---- models -----------------------------------------------------------------------------------------------

def churn_logistic_model(spark: SparkSession, data: ModelingData, params: ModelParams = ModelParams()) -> PipelineModel:
    def fit():
        medians, means, scales = training_scales(data)
        return models.fit_logistic(data.train, data.features, "churn_label", medians, means, scales,
                                   params.logistic_c, prefix="lr")
    return _pipeline_cached(spark, "churn_logistic", data, params.logistic_c, fit)


def spend_model(spark: SparkSession, data: ModelingData, params: ModelParams = ModelParams()) -> PipelineModel:
    def fit():
        train = data.train.withColumn("spend_label", (F.col("revenue_pred_window") > 0).cast("int"))
        medians, means, scales = training_scales(data)
        return models.fit_logistic(train, data.features, "spend_label", medians, means, scales,
                                   params.logistic_c, prefix="spend")
    return _pipeline_cached(spark, "spend_classifier", data, params.logistic_c, fit)


def churn_boosted_model(spark: SparkSession, data: ModelingData, params: ModelParams = ModelParams()) -> PipelineModel:
    def fit():
        return models.fit_boosted_classifier(data.train.persist(), data.features, "churn_label", params.churn,
                                             prefix="gbt")
    return _pipeline_cached(spark, "churn_boosted", data, params.churn, fit)


def revenue_model(spark: SparkSession, data: ModelingData, params: ModelParams = ModelParams()) -> PipelineModel:
    def fit():
        spenders = data.train.where(F.col("revenue_pred_window") > 0).withColumn(
            "log_revenue", F.log1p("revenue_pred_window")).persist()
        medians = medians_of(spenders, data.features)
        return models.fit_boosted_regressor(spenders, data.features, "log_revenue", medians, params.revenue,
                                            prefix="rev")
    return _pipeline_cached(spark, "revenue_regressor", data, params.revenue, fit)


def calibrated_model(spark: SparkSession, data: ModelingData,
                     params: ModelParams = ModelParams()) -> models.CalibratedChurnModel:
    return _cached(spark, "churn_calibrated", data, (params.churn, params.calibration_folds),
                   lambda: models.fit_calibrated(data.train, data.features, "churn_label", params.churn,
                                                 params.calibration_folds),
                   lambda m, p: m.save(p), lambda p: models.CalibratedChurnModel.load(p, params.calibration_folds))


def churn_logistic(spark: SparkSession, data_dir: str) -> DataFrame:
    data = modeling_data(spark, data_dir)
    return models.score(churn_logistic_model(spark, data), data.panel, "lr", "churn_prob", KEY)


def spend_classifier(spark: SparkSession, data_dir: str) -> DataFrame:
    data = modeling_data(spark, data_dir)
    return models.score(spend_model(spark, data), data.panel, "spend", "spend_prob", KEY)


def churn_boosted(spark: SparkSession, data_dir: str) -> DataFrame:
    data = modeling_data(spark, data_dir)
    return models.score(churn_boosted_model(spark, data), data.panel, "gbt", "churn_prob", KEY)


def churn_calibrated(spark: SparkSession, data_dir: str) -> DataFrame:
    data = modeling_data(spark, data_dir)
    with ThreadPoolExecutor(max_workers=2) as pool:
        raw = pool.submit(churn_boosted_model, spark, data)  # the raw model stays saved beside the calibrated one
        calibrated = pool.submit(calibrated_model, spark, data)
        raw.result()
        return calibrated.result().transform(data.panel, KEY)


def revenue_regressor(spark: SparkSession, data_dir: str) -> DataFrame:
    data = modeling_data(spark, data_dir)
    return models.score_revenue(revenue_model(spark, data), data.panel, "pred_revenue_if_spend", KEY)


def _ranked_table(spark: SparkSession, rows: list[tuple], value: str) -> DataFrame:
    df = spark.createDataFrame(rows, f"feature string, {value} double")
    # one row per model feature
    order = Window.orderBy(F.col(value).desc(), F.col("feature").asc())
    return df.withColumn("rank", F.row_number().over(order).cast("int"))


def feature_importance(spark: SparkSession, data_dir: str) -> DataFrame:
    return _feature_importance(spark, modeling_data(spark, data_dir))


def _feature_importance(spark: SparkSession, data: ModelingData) -> DataFrame:
    gbt = models.classifier_stage(churn_boosted_model(spark, data))
    imp = gbt.featureImportances.toArray()
    return _ranked_table(spark, [(f, float(imp[i])) for i, f in enumerate(data.features)], "importance")


def logistic_coefficients(spark: SparkSession, data_dir: str) -> DataFrame:
    return _logistic_coefficients(spark, modeling_data(spark, data_dir))


def _logistic_coefficients(spark: SparkSession, data: ModelingData) -> DataFrame:
    lr = models.classifier_stage(churn_logistic_model(spark, data))
    coef = lr.coefficients.toArray()
    return _ranked_table(spark, [(f, float(coef[i])) for i, f in enumerate(data.features)], "coefficient")


def score_churn_risk(spark: SparkSession, data_dir: str) -> DataFrame:
    """Churn scores of every panel row with the backtest risk score, stored as the churn-only table."""
    return _score_churn_risk(spark, modeling_data(spark, data_dir))


def _score_churn_risk(spark: SparkSession, data: ModelingData) -> DataFrame:
    prep.sanitize_features(data.panel, data.features)  # fails on an absent feature column
    scored = models.score(churn_boosted_model(spark, data), data.panel, "gbt", "churn_prob",
                          [*KEY, "revenue_pred_window"])
    out = scored.select(*KEY, "churn_prob", "revenue_pred_window",
                        (F.col("churn_prob") * F.col("revenue_pred_window")).alias("risk_score"))
    return store(spark, out, CHURN_SCORES_TABLE, data.data_dir)


# ---- explanation ------------------------------------------------------------------------------------------

def _explained(spark: SparkSession, data: ModelingData, only: DataFrame | None = None) -> tuple[DataFrame, PipelineModel]:
    """SHAP values of the test rows (or of the test rows whose key is in ``only``)."""
    model = churn_boosted_model(spark, data)
    ensemble = shap.read_ensemble(spark, models.classifier_stage(model), scratch_folder(spark))
    rows = data.test if only is None else data.test.join(only.select(*KEY), KEY, "left_semi")
    prepared = model.stages[0].transform(prep.sanitize_features(rows, data.features))
    inputs = [f"gbt_x{i}" for i in range(len(data.features))]
    return shap.shap_values(prepared, ensemble, data.features, inputs), model


def shap_values(spark: SparkSession, data_dir: str) -> DataFrame:
    return _shap_values(spark, modeling_data(spark, data_dir))


def _shap_values(spark: SparkSession, data: ModelingData) -> DataFrame:
    values, _ = _explained(spark, data)
    return store(spark, values, "shap_values", data.data_dir)


def shap_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    return shap.shap_summary(shap_values(spark, data_dir))


def explain_top_risk(spark: SparkSession, data_dir: str) -> DataFrame:
    """Contributions for the test row with the highest churn probability (ties by cutoff, then customer)."""
    return _explain_top_risk(spark, modeling_data(spark, data_dir))


def _explain_top_risk(spark: SparkSession, data: ModelingData) -> DataFrame:
    model = churn_boosted_model(spark, data)
    scores = models.score(model, data.test, "gbt", "churn_prob", KEY)
    top = spark.createDataFrame(
        scores.orderBy(F.col("churn_prob").desc(), "cutoff_date", "CustomerID").limit(1).collect(),
        scores.schema)  # one row
    values, _ = _explained(spark, data, only=top)
    return values.join(top, KEY).select(*KEY, "churn_prob", "feature", "feature_value", "contribution", "base_value")


# ---- scoring, saving and the whole run --------------------------------------------------------------------

def _value_scores(churn: PipelineModel, spend: PipelineModel, revenue: PipelineModel, panel: DataFrame) -> DataFrame:
    """Chained transforms on the same rows (no join, no shuffle), then expected revenue, CLV and loss."""
    scored = churn.transform(panel).withColumn("churn_prob", models.probability("gbt"))
    scored = spend.transform(scored).withColumn("spend_prob", models.probability("spend"))
    scored = revenue.transform(scored).withColumn(
        "pred_revenue_if_spend", F.greatest(F.expm1("rev_prediction"), F.lit(0.0)))
    out = scored.select(*KEY, *[finite_or_null(c).alias(c) for c in pred.SCORE_COLUMNS])
    return out.withColumns(pred.value_columns()).select(*KEY, *pred.SCORE_COLUMNS, *pred.VALUE_COLUMNS)


def _fit_value_models(spark: SparkSession, data: ModelingData):
    """The churn, spend and revenue models, fitted concurrently: they are independent small jobs."""
    with ThreadPoolExecutor(max_workers=3) as pool:
        futures = [pool.submit(fit, spark, data) for fit in (churn_boosted_model, spend_model, revenue_model)]
        return tuple(f.result() for f in futures)


def _save_model_set(spark: SparkSession, base: str, churn, spend, revenue, features: list[str]) -> None:
    churn.write().overwrite().save(f"{base}/churn")
    spend.write().overwrite().save(f"{base}/spend")
    revenue.write().overwrite().save(f"{base}/revenue")
    models.save_feature_list(spark, features, f"{base}/feature_list")


def _load_model_set(spark: SparkSession, base: str):
    return (PipelineModel.load(f"{base}/churn"), PipelineModel.load(f"{base}/spend"),
            PipelineModel.load(f"{base}/revenue"), models.load_feature_list(spark, f"{base}/feature_list"))


def model_roundtrip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Save the three models and the feature list, reload them and score the panel with the reloaded ones."""
    data = modeling_data(spark, data_dir)
    base = source_path(spark, data_dir, "models/roundtrip")
    _save_model_set(spark, base, *_fit_value_models(spark, data), data.features)
    churn, spend, revenue, features = _load_model_set(spark, base)
    prep.sanitize_features(data.panel, features)
    scored = _value_scores(churn, spend, revenue, data.panel)
    return scored.select(*KEY, *pred.SCORE_COLUMNS)


def _store_scores(spark: SparkSession, scores: DataFrame, run_id: int, data_dir: str) -> str:
    """Apply this run's scores to the model prediction store, kept apart from the store of delivered runs."""
    path = source_path(spark, data_dir, MODEL_STORE_TABLE)
    pred.apply_runs(spark, scores.withColumn("run_id", F.lit(run_id).cast("long")), path)
    return path


def _saved_run(spark: SparkSession, data_dir: str) -> tuple[int, str]:
    """Number and fingerprint of the last saved training run; 0 if there is none."""
    runs = read_stored(spark, TRAINING_RUN_TABLE, data_dir)
    return (0, "") if runs is None else tuple(runs.select("run_id", "fingerprint").first())


def train_and_score(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the panel, train and save the three models, score every cutoff, store, and report.

    A run on other data or features than the last one gets the next number, so
    its scores replace the earlier ones.
    """
    data = modeling_data(spark, data_dir)
    churn, spend, revenue = _fit_value_models(spark, data)
    last, fingerprint = _saved_run(spark, data_dir)
    run_id = last if fingerprint == data.fingerprint else last + 1
    _save_model_set(spark, source_path(spark, data_dir, f"models/run_{run_id}"), churn, spend, revenue, data.features)
    run = spark.createDataFrame([(run_id, data.fingerprint)], "run_id long, fingerprint string")
    store(spark, run, TRAINING_RUN_TABLE, data_dir)
    scores = store(spark, _value_scores(churn, spend, revenue, data.panel), "train_and_score_scores", data_dir)
    path = _store_scores(spark, scores, run_id, data_dir)
    last_cutoff = data.split.agg(F.max("cutoff_date")).first()[0]
    latest = pred.latest_predictions(spark, path, MODEL_LATEST_VIEW, cutoff=last_cutoff)
    run_decision_report(spark, scratch_table(rank_snapshot(latest)), source_path(spark, data_dir, "reports"),
                        source=MODEL_STORE_TABLE)
    return scores


def score_saved_models(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score the stored panel with the saved models and replace the scored cutoffs in the store.

    Trains first if no run was ever saved for ``data_dir``; a damaged model is an error.
    """
    run_id, _ = _saved_run(spark, data_dir)
    if not run_id:
        train_and_score(spark, data_dir)
        run_id, _ = _saved_run(spark, data_dir)
    churn, spend, revenue, features = _load_model_set(spark, source_path(spark, data_dir, f"models/run_{run_id}"))
    panel = snapshots.current_panel(spark, data_dir)
    prep.sanitize_features(panel, features)
    scores = store(spark, _value_scores(churn, spend, revenue, panel), "score_saved_models_scores", data_dir)
    _store_scores(spark, scores, run_id, data_dir)
    return scores


def score_current_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score everyone active up to the last day of the data, with the models fitted on the labelled panel.

    The scores are stored under that day in the model prediction store; its
    other cutoffs stay as they are.
    """
    data = modeling_data(spark, data_dir)
    customers = snapshots.current_features(spark, data_dir)
    prep.sanitize_features(customers, data.features)  # fails on an absent feature column
    scores = scratch_table(_value_scores(*_fit_value_models(spark, data), customers))
    _store_scores(spark, scores, max(_saved_run(spark, data_dir)[0], 1), data_dir)
    return scores


def _model_metrics(name: str, scored: DataFrame, score_col: str) -> DataFrame:
    auc = metrics.roc_auc(scored, score_col, "churn_label")
    ap = metrics.average_precision(scored, score_col, "churn_label").select("average_precision")
    row_auc = auc.first()
    row_ap = ap.first()
    spark = scored.sparkSession
    return spark.createDataFrame(
        [(name, int(row_auc["positives"] + row_auc["negatives"]), int(row_auc["positives"]), row_auc["auc"],
          row_ap["average_precision"])],
        "model string, test_rows long, positives long, roc_auc double, average_precision double")


def _test_scores(spark: SparkSession, data: ModelingData) -> DataFrame:
    """The test rows with the boosted model's churn score and the risk score made of it, stored."""
    scored = models.score(churn_boosted_model(spark, data), data.test, "gbt", "churn_prob", [*KEY, "churn_label", "revenue_pred_window"])
    return scratch_table(scored.withColumn("risk_score", F.col("churn_prob") * F.col("revenue_pred_window")))


def training_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """What training finds out about data and models, one figure per row, stored for reading later.

    Sections: correlated features, missing values, coefficients of the logistic
    model, importances of the boosted one, and revenue captured by its scores.
    """
    data = modeling_data(spark, data_dir)
    return _training_report(spark, data, _test_scores(spark, data))


def _training_report(spark: SparkSession, data: ModelingData, test_scores: DataFrame) -> DataFrame:
    capture = metrics.revenue_capture(test_scores, {"churn_prob": "churn_prob", "risk_score": "risk_score"})
    sections = [
        ("correlation", prep.correlated_features(data.panel, prep.MODEL_FEATURES), "feature_a", "feature_b", "abs_corr"),
        ("missing", prep.missing_value_counts(data.panel, data.split, prep.MODEL_FEATURES), "feature", "scope", "missing"),
        ("coefficient", _logistic_coefficients(spark, data), "feature", None, "coefficient"),
        ("importance", _feature_importance(spark, data), "feature", None, "importance"),
        ("capture", capture, "ranking", "pct", "capture_share"),
    ]
    parts = [figures.select(F.lit(name).alias("section"), F.col(item).alias("item"),
                            (F.col(detail).cast("string") if detail else F.lit("")).alias("detail"),
                            F.col(value).cast("double").alias("value"))
             for name, figures, item, detail, value in sections]
    return store(spark, reduce(DataFrame.unionByName, parts), "training_report", data.data_dir)


def train_churn_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """The churn training job: fit, evaluate, explain, back-test, store scores and save the models."""
    data = modeling_data(spark, data_dir)
    logistic = churn_logistic_model(spark, data)
    boosted = churn_boosted_model(spark, data)
    calibrated = calibrated_model(spark, data)
    test_keep = [*KEY, "churn_label", "revenue_pred_window"]
    rows = [
        _model_metrics("churn_logistic", models.score(logistic, data.test, "lr", "churn_prob", test_keep), "churn_prob"),
        _model_metrics("churn_boosted", models.score(boosted, data.test, "gbt", "churn_prob", test_keep), "churn_prob"),
        _model_metrics("churn_calibrated", calibrated.transform(data.test, test_keep, "churn_prob"), "churn_prob"),
    ]
    test_scores = _test_scores(spark, data)
    _training_report(spark, data, test_scores)
    summary, targeted = metrics.retention_backtest(test_scores)
    store(spark, targeted, "retention_backtest_targets", data.data_dir)
    store(spark, summary, "retention_backtest", data.data_dir)
    _shap_values(spark, data)
    store(spark, _explain_top_risk(spark, data), "explain_top_risk", data.data_dir)
    _score_churn_risk(spark, data)
    models.save_feature_list(spark, data.features, source_path(spark, data.data_dir, "models/feature_list"))
    out = rows[0]
    for r in rows[1:]:
        out = out.unionByName(r)
    return out


def train_revenue_models(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit and evaluate the spend classifier and the revenue-if-spend regressor; save both."""
    data = modeling_data(spark, data_dir)
    with ThreadPoolExecutor(max_workers=2) as pool:
        spend_future, revenue_future = pool.submit(spend_model, spark, data), pool.submit(revenue_model, spark, data)
        spend, revenue = spend_future.result(), revenue_future.result()
    base = source_path(spark, data_dir, "models/revenue_models")
    spend.write().overwrite().save(f"{base}/spend")
    revenue.write().overwrite().save(f"{base}/revenue")
    models.save_feature_list(spark, data.features, f"{base}/feature_list")
    test = data.test.withColumn("spend_label", (F.col("revenue_pred_window") > 0).cast("int"))
    spend_scores = models.score(spend, test, "spend", "spend_prob", [*KEY, "spend_label"])
    auc = metrics.roc_auc(spend_scores, "spend_prob", "spend_label").first()
    ap = metrics.average_precision(spend_scores, "spend_prob", "spend_label").first()
    spenders = test.where(F.col("revenue_pred_window") > 0)
    reg = metrics.regression_metrics(
        models.score_revenue(revenue, spenders, "pred_revenue_if_spend", [*KEY, "revenue_pred_window"]),
        "pred_revenue_if_spend", "revenue_pred_window").first()
    return spark.createDataFrame(
        [(auc["auc"], ap["average_precision"], int(reg["rows"]), reg["mae"], reg["r2"])],
        "spend_auc double, spend_average_precision double, revenue_rows long, revenue_mae double, revenue_r2 double")

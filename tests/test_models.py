"""Models on a planted-signal panel: the logistic optimum, held-out ranking, calibration, round trips."""

import datetime as dt
import random

import numpy as np
import pytest
from pyspark.ml import PipelineModel
from pyspark.sql import Observation
from pyspark.sql import functions as F

from patronage.config import BoostingParams
from patronage.operators import models, preparation as prep

SMALL_TREES = BoostingParams(max_iter=15, max_depth=3, step_size=0.3, subsampling_rate=0.8, feature_subset="0.8")


@pytest.fixture(scope="module")
def planted(spark):
    """A made-up panel: churn rises with recency, future revenue with past revenue."""
    rnd = random.Random(11)
    rows = []
    for c in range(10):
        cutoff = dt.date(2022, 1, 1) + dt.timedelta(days=30 * c)
        for cust in range(80):
            recency = rnd.randint(1, 180)
            tenure = rnd.randint(recency, 180)
            net = rnd.uniform(-50, 2000)
            churn = int(recency + rnd.gauss(0, 25) > 95)
            revenue = 0.0 if churn else max(0.0, net * rnd.uniform(0.2, 0.8) + rnd.gauss(0, 50))
            cadence = None if rnd.random() < 0.2 else rnd.uniform(0, 60)
            ratio = float("inf") if (c, cust) == (3, 7) else rnd.uniform(0, 0.3)
            rows.append((cutoff, cust, net, net / 10, recency, tenure, rnd.randint(0, 3), rnd.randint(0, 6),
                         rnd.randint(0, 20), net / 4, cadence, ratio, 1.0, revenue, churn))
    schema = ("cutoff_date date, CustomerID long, net_revenue_obs double, avg_revenue_per_line_obs double, "
              "recency_days_obs long, tenure_days_obs long, invoice_count_30d long, invoice_count_90d long, "
              "txn_count_30d long, net_revenue_30d double, avg_days_between_invoices double, "
              "return_ratio_obs double, constant_feature double, revenue_pred_window double, churn_label int")
    panel = spark.createDataFrame(rows, schema)
    split = prep.temporal_split(panel)
    joined = prep.with_split(panel, split).persist()
    return panel, joined.where("split = 'train'"), joined.where("split = 'test'")


def test_feature_list(planted):
    panel, train, _ = planted
    feats = prep.select_model_features(panel, train)
    assert feats[:10] == prep.MODEL_FEATURES
    assert feats[10:] == ["constant_feature"]
    assert prep.select_model_features(panel.withColumn("constant_feature", F.lit(None).cast("double")), train)[:10] \
        == prep.MODEL_FEATURES


def _prepared(planted):
    _, train, _ = planted
    medians = {r["feature"]: r["median"] for r in prep.impute_medians(train, prep.MODEL_FEATURES).collect()}
    table = prep.standardize(train, medians).collect()
    means = {r["feature"]: r["mean"] for r in table}
    scales = {r["feature"]: r["scale"] for r in table}
    return medians, means, scales


def test_logistic_reaches_the_unique_optimum(planted):
    _, train, _ = planted
    medians, means, scales = _prepared(planted)
    model = models.fit_logistic(train, prep.MODEL_FEATURES, "churn_label", medians, means, scales, c=1.0)
    out = model.transform(train).select([f"lr_x{i}" for i in range(10)] + ["churn_label"]).toPandas()
    x = out[[f"lr_x{i}" for i in range(10)]].to_numpy()
    y = out["churn_label"].to_numpy().astype(float)
    w, b = np.zeros(10), 0.0
    for _ in range(60):  # Newton's method on ½‖w‖² + Σ logloss
        p = 1 / (1 + np.exp(-(x @ w + b)))
        s = p * (1 - p)
        grad = np.concatenate([w + x.T @ (p - y), [np.sum(p - y)]])
        xb = np.hstack([x, np.ones((len(x), 1))])
        hess = xb.T @ (xb * s[:, None]) + np.diag([1.0] * 10 + [0.0])
        step = np.linalg.solve(hess, grad)
        w, b = w - step[:10], b - step[10]
    lr = models.classifier_stage(model)
    assert lr.coefficients.toArray() == pytest.approx(w, abs=1e-5)
    assert lr.intercept == pytest.approx(b, abs=1e-5)


def test_models_score_after_the_session_observed_a_metric(spark, planted):
    _, train, test = planted
    medians, means, scales = _prepared(planted)
    counted = Observation()
    spark.range(5).observe(counted, F.count(F.lit(1)).alias("rows")).collect()
    assert counted.get == {"rows": 5}
    model = models.fit_logistic(train, prep.MODEL_FEATURES, "churn_label", medians, means, scales)
    assert len(models.score(model, test, "lr", "churn_prob", ["CustomerID"]).collect()) == test.count()
    tiny = BoostingParams(max_iter=2, max_depth=2, step_size=0.3)
    calibrated = models.fit_calibrated(train, prep.MODEL_FEATURES, "churn_label", tiny, folds=2)
    assert len(calibrated.transform(test, ["CustomerID"]).collect()) == test.count()


def test_calibrated_probabilities(planted):
    panel, train, _ = planted
    cal = models.fit_calibrated(train, prep.MODEL_FEATURES, "churn_label", SMALL_TREES, folds=3)
    out = cal.transform(panel, ["cutoff_date", "CustomerID"]).collect()
    assert len(out) == panel.count()
    assert all(0 <= r["churn_prob_calibrated"] <= 1 for r in out)


def test_folds_are_stratified(planted):
    _, train, _ = planted
    folds = models.stratified_folds(train, "churn_label", 3).groupBy("churn_label", "fold").count().collect()
    by_label = {}
    for r in folds:
        by_label.setdefault(r["churn_label"], []).append(r["count"])
    for counts in by_label.values():
        assert len(counts) == 3 and max(counts) - min(counts) <= 1


def test_revenue_model_and_round_trip(planted, tmp_path):
    panel, train, _ = planted
    spenders = train.where("revenue_pred_window > 0").withColumn("log_revenue", F.log1p("revenue_pred_window"))
    medians = {r["feature"]: r["median"] for r in prep.impute_medians(spenders, prep.MODEL_FEATURES).collect()}
    params = BoostingParams(max_iter=10, max_depth=3, step_size=0.1, subsampling_rate=1.0, feature_subset="all",
                            max_bins=64, min_instances_per_node=5)
    model = models.fit_boosted_regressor(spenders, prep.MODEL_FEATURES, "log_revenue", medians, params)
    before = models.score_revenue(model, panel, "pred", ["cutoff_date", "CustomerID"]).orderBy(
        "cutoff_date", "CustomerID").collect()
    assert all(r["pred"] is not None and r["pred"] >= 0 for r in before)
    path = str(tmp_path / "revenue")
    model.write().overwrite().save(path)
    model.write().overwrite().save(path)  # saving again over the same place replaces it
    after = models.score_revenue(PipelineModel.load(path), panel, "pred", ["cutoff_date", "CustomerID"]).orderBy(
        "cutoff_date", "CustomerID").collect()
    assert [r["pred"] for r in before] == [r["pred"] for r in after]

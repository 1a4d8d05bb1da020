"""Training jobs end to end on the smallest stored tables."""

from pyspark.sql import functions as F

from patronage.config import ModelParams
from patronage.operators import models
from patronage.operators import predictions as pred
from patronage.plans import training
from patronage.session import source_path


def test_a_model_is_reused_only_for_the_same_parameters(spark, sf0001):
    data = training.modeling_data(spark, sf0001)
    weights = [models.classifier_stage(training.churn_logistic_model(spark, data, ModelParams(logistic_c=c))).coefficients.toArray()
               for c in (1.0, 0.0001, 1.0)]
    assert (weights[0] == weights[2]).all() and abs(weights[1]).sum() < 0.5 * abs(weights[0]).sum()


def test_training_scoring_and_report(spark, sf0001):
    trained = training.train_and_score(spark, sf0001)
    scores = trained.orderBy("cutoff_date", "CustomerID").collect()
    assert scores and all(0 <= r.churn_prob <= 1 and 0 <= r.spend_prob <= 1 and r.expected_loss >= 0 for r in scores)
    held = pred.read_store(spark, source_path(spark, sf0001, training.MODEL_STORE_TABLE))
    before = {tuple(r) for r in held.collect()}
    for _ in range(2):
        again = training.score_saved_models(spark, sf0001)
        assert again.orderBy("cutoff_date", "CustomerID").collect() == scores
    assert {tuple(r) for r in held.collect()} == before and len(before) == len(scores)

    report = training.training_report(spark, sf0001)
    assert {"missing", "coefficient", "importance", "capture"} <= {r.section for r in report.select("section").distinct().collect()}
    assert report.groupBy("section", "item", "detail").count().where("count > 1").isEmpty()
    total = report.where("section = 'importance'").agg(F.sum("value")).first()[0]
    assert abs(total - 1) < 1e-6

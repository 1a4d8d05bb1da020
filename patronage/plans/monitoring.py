"""Jobs that look back: what campaigns brought, whether predictions came true, and how the data have moved."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from patronage.operators import drift, outcomes
from patronage.operators import windows as win
from patronage.plans import training
from patronage.plans.campaigns import write_prediction_store
from patronage.plans.ingest import load_fact


def _contacts(spark: SparkSession, data_dir: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/campaign_contacts.parquet")


def campaign_outcomes(spark: SparkSession, data_dir: str) -> DataFrame:
    """What contacted customers brought after each campaign, beside the control group that was held out."""
    return outcomes.campaign_outcomes(_contacts(spark, data_dir), load_fact(spark, data_dir))


def measured_save_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    """The share of would-be churners that a contact kept, per campaign and to date."""
    fact = load_fact(spark, data_dir)
    return outcomes.measured_save_rate(_contacts(spark, data_dir), fact, win.day_range(fact)[1])


def prediction_accuracy(spark: SparkSession, data_dir: str) -> DataFrame:
    """The stored predictions of every cutoff against what the scored customers then did."""
    fact = load_fact(spark, data_dir)
    return outcomes.prediction_accuracy(write_prediction_store(spark, data_dir), fact, win.day_range(fact)[1])


def repurchase_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """How likely customers are to return after a given silence; shows whether the churn window is a sensible one."""
    return outcomes.repurchase_curve(load_fact(spark, data_dir))


def model_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every model feature and the stored churn probability, per cutoff, against the training cutoffs."""
    data = training.modeling_data(spark, data_dir)
    values = drift.stacked(data.panel, data.features).union(drift.stacked(write_prediction_store(spark, data_dir), ["churn_prob"]))
    return drift.drift(values, data.split.where("split = 'train'"))

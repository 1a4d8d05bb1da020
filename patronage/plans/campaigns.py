"""Prediction-store and campaign jobs over scored customers.

Scoring runs land in ``score_snapshots``; the store keeps, per cutoff, the
rows of the newest run. Campaign jobs read only the latest cutoff of the
store, rank it once and choose contact lists under a budget and capacity.
"""

from __future__ import annotations

import datetime as dt
import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from patronage.config import CampaignParams
from patronage.operators import predictions as pred
from patronage.operators import targeting as tgt
from patronage.session import source_path
from patronage.sources import exports
from patronage.sources.scratch import scratch_table
from patronage.sources.store import input_signature, read_stored, store

STORE_TABLE = "predictions_customer"
LATEST_VIEW = "predictions_customer_latest"
RANKED_TABLE = "ranked_latest_snapshot"


def snapshots(spark: SparkSession, data_dir: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/score_snapshots.parquet")


def score_customer_value(spark: SparkSession, data_dir: str) -> DataFrame:
    return pred.score_customer_value(snapshots(spark, data_dir))


def dedupe_snapshot(spark: SparkSession, data_dir: str) -> DataFrame:
    return pred.dedupe_snapshot(snapshots(spark, data_dir))


def write_prediction_store(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply every scoring run to the store and return the store."""
    path = source_path(spark, data_dir, STORE_TABLE)
    pred.apply_runs(spark, pred.score_customer_value(snapshots(spark, data_dir)), path)
    return pred.read_store(spark, path)


def latest_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    write_prediction_store(spark, data_dir)
    return pred.latest_predictions(spark, source_path(spark, data_dir, STORE_TABLE), LATEST_VIEW)


def _snapshot_signature(spark: SparkSession, data_dir: str) -> str:
    return input_signature(spark, [f"{data_dir}/score_snapshots.parquet"])


def prediction_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    return pred.prediction_profile(write_prediction_store(spark, data_dir))


def _ranked(spark: SparkSession, data_dir: str) -> DataFrame:
    """The latest snapshot with its loss and value ranks, stored and reused while the scoring input is unchanged."""
    signature = _snapshot_signature(spark, data_dir)
    ranked = read_stored(spark, RANKED_TABLE, data_dir, signature)
    if ranked is None:
        ranked = store(spark, tgt.rank_snapshot(latest_predictions(spark, data_dir)), RANKED_TABLE, data_dir, signature)
    return ranked


def percentile_rank(spark: SparkSession, data_dir: str) -> DataFrame:
    return _ranked(spark, data_dir).select("CustomerID", "expected_loss", "loss_rank", "expected_clv", "clv_rank")


def budget_targets(spark: SparkSession, data_dir: str, params: CampaignParams = CampaignParams()) -> DataFrame:
    params.validate()
    return tgt.budget_targets(_ranked(spark, data_dir), params)


def campaign_summary(spark: SparkSession, data_dir: str, params: CampaignParams = CampaignParams()) -> DataFrame:
    return tgt.campaign_summary(budget_targets(spark, data_dir, params), params)


def blended_targets(spark: SparkSession, data_dir: str, params: CampaignParams = CampaignParams()) -> DataFrame:
    params.validate()
    return tgt.blended_targets(_ranked(spark, data_dir), params)


def _lists(spark: SparkSession, data_dir: str, params: CampaignParams) -> tuple[DataFrame, DataFrame]:
    params.validate()
    ranked = _ranked(spark, data_dir)
    if ranked.isEmpty():
        raise ValueError("the latest snapshot is empty")
    return tgt.budget_targets(ranked, params), tgt.blended_targets(ranked, params)


def target_overlap(spark: SparkSession, data_dir: str, params: CampaignParams = CampaignParams()) -> DataFrame:
    return tgt.target_overlap(*_lists(spark, data_dir, params))


def compare_strategies(spark: SparkSession, data_dir: str, params: CampaignParams = CampaignParams()) -> DataFrame:
    return tgt.compare_strategies(*_lists(spark, data_dir, params), params)


def target_preview(spark: SparkSession, data_dir: str, params: CampaignParams = CampaignParams()) -> DataFrame:
    return tgt.target_preview(*_lists(spark, data_dir, params), rows=params.preview_rows)


def weight_sweep(spark: SparkSession, data_dir: str, params: CampaignParams = CampaignParams()) -> DataFrame:
    params.validate()
    return tgt.weight_sweep(_ranked(spark, data_dir), params)


def campaign_plan_evaluation(spark: SparkSession, data_dir: str) -> DataFrame:
    plans = spark.read.parquet(f"{data_dir}/campaign_plans.parquet")
    return tgt.campaign_plan_evaluation(plans, _ranked(spark, data_dir))


def run_decision_report(spark: SparkSession, ranked: DataFrame, out_dir: str,
                        params: CampaignParams = CampaignParams(), run_time: dt.datetime | None = None,
                        source: str = STORE_TABLE) -> tuple[DataFrame, dict]:
    """Build both lists of a ranked snapshot, write them as CSV and write the JSON report.

    ``source`` names where the scores came from. Returns the stacked lists and the paths written.
    """
    params.validate()
    if ranked.isEmpty():
        raise ValueError("the latest snapshot is empty")
    run_time = run_time or dt.datetime.now().replace(microsecond=0)
    cutoff = ranked.agg(F.max("cutoff_date")).first()[0]
    loss_list = scratch_table(tgt.budget_targets(ranked, params))
    blended_list = scratch_table(tgt.blended_targets(ranked, params))
    files = {
        "loss_csv": os.path.join(out_dir, exports.list_file_name("top_loss", cutoff, run_time)),
        "blended_csv": os.path.join(out_dir, exports.list_file_name("top_blended", cutoff, run_time)),
    }
    exports.write_ordered_csv(loss_list, files["loss_csv"], exports.LOSS_FILE_COLUMNS)
    exports.write_ordered_csv(blended_list, files["blended_csv"], exports.BLENDED_FILE_COLUMNS)
    files["report_json"] = os.path.join(out_dir, f"run_report_{cutoff.isoformat()}_{run_time.strftime('%Y%m%dT%H%M%S')}.json")
    assumptions = {"budget_eur": float(params.budget), "cost_per_customer": float(params.cost_per_customer),
                   "max_customers": int(params.max_customers), "save_rate": float(params.save_rate),
                   "w_loss": float(params.w_loss), "w_clv": float(params.w_clv), "source": source}
    exports.write_run_report(
        spark, files["report_json"], cutoff=cutoff, generated_at=run_time, assumptions=assumptions,
        strategies=tgt.compare_strategies(loss_list, blended_list, params),
        preview=tgt.tagged_lists(loss_list, blended_list).where(F.col("target_rank") <= params.preview_rows).select(
            "strategy", "target_rank", "CustomerID", "expected_loss", "expected_clv", "churn_prob", "spend_prob"), files=files)
    return tgt.tagged_lists(loss_list, blended_list), files


def decision_report(spark: SparkSession, data_dir: str, params: CampaignParams = CampaignParams()) -> DataFrame:
    """The decision job: both contact lists of the latest snapshot, written as CSV with a JSON report."""
    lists, _ = run_decision_report(spark, _ranked(spark, data_dir), source_path(spark, data_dir, "reports"), params)
    return lists


def export_target_lists(spark: SparkSession, data_dir: str, params: CampaignParams = CampaignParams()) -> DataFrame:
    """Write both lists as CSV files and read the files back line by line."""
    _, files = run_decision_report(spark, _ranked(spark, data_dir), source_path(spark, data_dir, "reports"), params)
    loss = exports.read_list_csv(spark, files["loss_csv"], "top_loss", exports.LOSS_FILE_COLUMNS)
    blended = exports.read_list_csv(spark, files["blended_csv"], "top_blended", exports.BLENDED_FILE_COLUMNS)
    return loss.unionByName(blended)


def run_report(spark: SparkSession, data_dir: str, params: CampaignParams = CampaignParams()) -> DataFrame:
    """Write the decision job's report and read it back: one row per first target, with its strategy's summary."""
    _, files = run_decision_report(spark, _ranked(spark, data_dir), source_path(spark, data_dir, "reports"), params)
    return exports.read_run_report(spark, files["report_json"])


def stream_prediction_store(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the continuous store maintenance until the scoring rows are consumed, and return the store."""
    from patronage.streaming.jobs import progress_folder, start_prediction_store
    pattern = "score_snapshots*.parquet"
    base = progress_folder(spark, "prediction_store", data_dir, pattern)
    start_prediction_store(spark, f"{data_dir}/{pattern}", f"{base}/store", f"{base}/checkpoint", file_pattern="*").awaitTermination()
    return pred.read_store(spark, f"{base}/store")


def customer_value_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """The latest snapshot's customers by churn-risk band and value band, with their expected value and loss."""
    return tgt.customer_value_segments(_ranked(spark, data_dir))

"""Global running totals, tied percentile ranks and campaign choices on hand-made scores."""

import random

import pandas as pd
import pytest

from patronage.config import CampaignParams
from patronage.operators import ranking


def test_running_total_matches_pandas_with_heavy_ties(spark):
    rnd = random.Random(7)
    rows = [(i, rnd.choice([0.0, 0.0, 0.0, 1.5, 2.0, None]), rnd.randint(0, 3)) for i in range(3000)]
    df = spark.createDataFrame(rows, "id long, score double, w long")
    out, total = ranking.running_total(df, [("score", False), ("id", True)], weight="w", out="cum", partitions=7)
    got = out.toPandas().set_index("id")["cum"]
    pdf = pd.DataFrame(rows, columns=["id", "score", "w"])
    pdf["s"] = pdf["score"].fillna(float("-inf"))
    pdf = pdf.sort_values(["s", "id"], ascending=[False, True])
    expected = pdf.set_index("id")["w"].cumsum()
    assert total == pdf["w"].sum()
    assert (got.sort_index() == expected.sort_index()).all()


def test_percentile_rank_averages_ties(spark):
    rows = [(1, 5.0), (2, 3.0), (3, 3.0), (4, None), (5, 9.0), (6, 3.0)]
    df = spark.createDataFrame(rows, "CustomerID long, x double")
    got = {r["CustomerID"]: r["p"] for r in ranking.percentile_rank(df, "x", "p").collect()}
    expected = pd.Series([5.0, 3.0, 3.0, None, 9.0, 3.0], index=[1, 2, 3, 4, 5, 6]).rank(method="average") / 5
    for k, v in expected.items():
        assert (got[k] is None) if pd.isna(v) else got[k] == pytest.approx(v)


# made-up scores: spend 0.5 throughout
SNAPSHOT = [
    (1, 0.75, 320.0), (2, 0.5, 400.0), (3, 0.25, 800.0), (4, 0.5, 80.0), (5, 0.125, 1280.0),
]


PARAMS = CampaignParams(budget=2, cost_per_customer=1, max_customers=3, save_rate=0.15, w_loss=0.7, w_clv=0.3)


def test_invalid_campaigns_fail():
    for bad in [CampaignParams(cost_per_customer=0), CampaignParams(budget=-1), CampaignParams(max_customers=0),
                CampaignParams(save_rate=1.5)]:
        with pytest.raises(ValueError):
            bad.target_count()


def test_floor_division_in_double():
    assert CampaignParams(budget=1.0, cost_per_customer=0.1, max_customers=100).target_count() == 9
    assert CampaignParams(budget=750, cost_per_customer=0.1, max_customers=10_000).target_count() == 7499


def test_lists_of_any_length_follow_one_order(spark):
    df = spark.range(0, 500).selectExpr("id AS CustomerID", "cast(id % 7 AS double) AS s")
    expected = sorted(range(500), key=lambda i: (-(i % 7), i))
    for k in (0, 120, 700):
        best = ranking.top_k(df, [("s", False), ("CustomerID", True)], k).orderBy("target_rank").collect()
        assert [r["CustomerID"] for r in best] == expected[:k]


def test_a_budget_without_limit():
    assert CampaignParams(budget=float("inf")).target_count() == CampaignParams(budget=1e300, cost_per_customer=1e-9).target_count() == 2000
    with pytest.raises(ValueError, match="save_rate.*1.5"):
        CampaignParams(save_rate=1.5).validate()

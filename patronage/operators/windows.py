"""The time model: cutoff grids and the windows around each cutoff.

A cutoff ``c`` is a calendar day taken at midnight. Its observation window is
``[c - obs, c)``, the gap ``[c, c + gap)`` and the prediction window
``[c + gap, c + gap + pred)``. A grid is regular, so it is fully described by
its first cutoff, its length and its step; that lets a line find its cutoffs
by arithmetic instead of a range join.
"""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from patronage.config import WindowParams


@dataclass(frozen=True)
class CutoffGrid:
    """A regular grid of ``count`` cutoffs, ``step_days`` apart, from ``first_cutoff``."""

    first_cutoff: dt.date
    count: int
    step_days: int

    @property
    def cutoffs(self) -> list[dt.date]:
        return [self.first_cutoff + dt.timedelta(days=i * self.step_days) for i in range(self.count)]

    @property
    def last_cutoff(self) -> dt.date:
        return self.first_cutoff + dt.timedelta(days=(self.count - 1) * self.step_days)


class EmptyGridError(ValueError):
    """No cutoff has its observation, gap and prediction windows inside the data."""


def day_range(fact: DataFrame) -> tuple[dt.date | None, dt.date | None]:
    """Calendar days of the earliest and latest ``InvoiceDate`` (NULL ignored): one small aggregate."""
    row = fact.agg(F.to_date(F.min("InvoiceDate")).alias("d0"),
                   F.to_date(F.max("InvoiceDate")).alias("d1")).first()
    return row["d0"], row["d1"]


def rolling_grid(first_day: dt.date | None, last_day: dt.date | None,
                 params: WindowParams = WindowParams()) -> CutoffGrid:
    """Cutoffs from ``first_day + obs`` to ``last_day - gap - pred`` inclusive, every step."""
    if first_day is None or last_day is None:
        return CutoffGrid(dt.date(1970, 1, 1), 0, params.step_days)
    start = first_day + dt.timedelta(days=params.observation_days)
    stop = last_day - dt.timedelta(days=params.horizon_days)
    count = 0 if start > stop else (stop - start).days // params.step_days + 1
    return CutoffGrid(start, count, params.step_days)


def latest_grid(last_day: dt.date | None, params: WindowParams = WindowParams()) -> CutoffGrid:
    """One cutoff whose prediction window ends at midnight of the last transaction day."""
    if last_day is None:
        return CutoffGrid(dt.date(1970, 1, 1), 0, params.step_days)
    return CutoffGrid(last_day - dt.timedelta(days=params.horizon_days), 1, params.step_days)


def grid_frame(spark: SparkSession, grid: CutoffGrid) -> DataFrame:
    """The grid as rows of ``cutoff_index`` (int, from 0) and ``cutoff_date``."""
    return (
        spark.range(grid.count)
        .select(
            F.col("id").cast("int").alias("cutoff_index"),
            F.date_add(F.lit(grid.first_cutoff), (F.col("id") * grid.step_days).cast("int")).alias("cutoff_date"),
        )
    )


def window_columns(cutoff: str = "cutoff_date", params: WindowParams = WindowParams()) -> list:
    """The six window boundaries of a cutoff column, as ``DateType`` columns."""
    c = F.col(cutoff)
    return [
        F.date_sub(c, params.observation_days).alias("observation_start"),
        c.alias("observation_end"),
        c.alias("gap_start"),
        F.date_add(c, params.gap_days).alias("gap_end"),
        F.date_add(c, params.gap_days).alias("prediction_start"),
        F.date_add(c, params.horizon_days).alias("prediction_end"),
    ]


def cutoff_windows(spark: SparkSession, grid: CutoffGrid, params: WindowParams = WindowParams()) -> DataFrame:
    """One row per cutoff with its six window boundaries."""
    return grid_frame(spark, grid).select("cutoff_date", *window_columns("cutoff_date", params))


def latest_windows(fact: DataFrame, params: WindowParams = WindowParams()) -> DataFrame:
    """The six windows laid backwards from midnight of the last transaction day, as one row."""
    m = F.to_date(F.max("InvoiceDate"))
    pred_start = F.date_sub(m, params.prediction_days)
    gap_start = F.date_sub(pred_start, params.gap_days)
    return fact.agg(
        F.date_sub(gap_start, params.observation_days).alias("observation_start"),
        gap_start.alias("observation_end"),
        gap_start.alias("gap_start"),
        pred_start.alias("gap_end"),
        pred_start.alias("prediction_start"),
        m.alias("prediction_end"),
    )

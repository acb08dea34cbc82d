"""Model the expected number of rows written by a sync and flag volume anomalies.

A run's log volume is modelled as a per-destination level plus a weekday effect. Both are fitted by
median polish (Tukey, 1977), which is robust to the mass deletes that the model should flag.
"""

from __future__ import annotations

from dataclasses import dataclass
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from driftless.monitoring.run_log import (
    DESTINATION_COLUMNS,
    distinct_runs,
    rows_written,
    succeeded,
)
from driftless.operators.lookup import skew_aware_join
from driftless.workspace import CountedRows, Workspace

# A run is anomalous if its volume exceeds ANOMALY_MARGIN + ANOMALY_FACTOR * expected volume.
ANOMALY_MARGIN = 10
ANOMALY_FACTOR = 5


def run_volumes(log: DataFrame) -> DataFrame:
    """Return the successful runs with their destination, ``run_date`` and ``volume``."""
    valid_runs = log.filter(succeeded() & (rows_written() >= 0))
    run_date = F.col("started_at").cast("date").alias("run_date")
    return distinct_runs(
        valid_runs, *DESTINATION_COLUMNS, run_date, rows_written().alias("volume")
    )


@dataclass(frozen=True)
class VolumeModel:
    """Materialized destination levels, weekday effects and a fallback for unseen destinations."""

    levels: CountedRows
    weekday_effects: list[float]
    usual_level: float

    @classmethod
    def fit(cls, runs: DataFrame) -> VolumeModel:
        """Fit initial levels, weekday effects, then final levels on ``run_volumes`` output."""
        work = Workspace(runs.sparkSession)
        log_volume = F.log1p("volume")

        def compute_levels(value: Column) -> CountedRows:
            levels = runs.groupBy(DESTINATION_COLUMNS).agg(
                _approx_median(value).alias("level")
            )
            return work.store_counted(levels, "levels")

        by_weekday = skew_aware_join(
            runs, compute_levels(log_volume), DESTINATION_COLUMNS
        ).groupBy(F.weekday("run_date"))
        median_residuals = dict(
            by_weekday.agg(_approx_median(log_volume - F.col("level"))).collect()
        )
        effects = [median_residuals.get(weekday, 0.0) for weekday in range(7)]
        levels = compute_levels(log_volume - _weekday_effect(effects))
        return cls(
            levels,
            effects,
            levels.rows.agg(_approx_median(F.col("level"))).first()[0] or 0.0,
        )

    def predict(self, runs: DataFrame) -> DataFrame:
        """Add ``expected_volume``, predicted from the destination and weekday only."""
        log_volume = F.coalesce("level", F.lit(self.usual_level)) + _weekday_effect(
            self.weekday_effects
        )
        expected = F.greatest(F.expm1(log_volume), F.lit(0.0)).alias("expected_volume")
        return skew_aware_join(runs, self.levels, DESTINATION_COLUMNS, "left").select(
            *runs.columns, expected
        )


def _approx_median(value: Column) -> Column:
    """Approximate the median with a sketch, so memory stays bounded for busy destinations."""
    return F.percentile_approx(value, 0.5, accuracy=1000)


def _weekday_effect(effects: list[float]) -> Column:
    return F.get(F.lit(effects), F.weekday("run_date"))


def flag_unusual_volumes(log: DataFrame, cutoff: date) -> DataFrame:
    """Train on the runs before ``cutoff`` and flag subsequent runs with abnormally high volume."""
    runs = Workspace(log.sparkSession).store(run_volumes(log), "runs")
    model = VolumeModel.fit(runs.filter(F.col("run_date") < cutoff))
    is_anomaly = F.col("volume") > ANOMALY_MARGIN + ANOMALY_FACTOR * F.col(
        "expected_volume"
    )
    scored = model.predict(runs.filter(F.col("run_date") >= cutoff))
    return scored.select(
        "run_id", "volume", "expected_volume", is_anomaly.alias("unusual")
    )

"""Time-to-event (survival) analysis for right-censored data."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, datediff, desc, product


def compute_time_to_event_curve(
    observations: DataFrame, as_of_date: Column, outcome: str
) -> DataFrame:
    """Return (days, waiting, <outcome>, <outcome>_share) from ``start`` and ``end`` dates, with ``end`` null if open.

    Each duration in days has the number at risk, the number of events and the cumulative event probability. Open
    observations are right-censored at ``as_of_date``, so recent ones do not bias the curve downward
    (Kaplan and Meier, "Nonparametric estimation from incomplete observations", 1958).
    """
    duration_counts = (
        observations.withColumn("days", datediff(coalesce("end", as_of_date), "start"))
        .groupBy("days")
        .agg(count("*").alias("waits"), count("end").alias(outcome))
    )
    # One row per distinct duration, which bounds these unpartitioned windows.
    desc_window = Window.orderBy(desc("days"))
    asc_window = Window.orderBy("days")
    survival_probability = product(1 - col(outcome) / col("waiting")).over(asc_window)
    return duration_counts.withColumn(
        "waiting", F.sum("waits").over(desc_window)
    ).select(
        "days", "waiting", outcome, (1 - survival_probability).alias(f"{outcome}_share")
    )

"""Forecasts of station utilization from past statuses and the weather.

The model is a mean and a row of corrections to it: per station, per hour of
day, per station and hour, and per weather band. Each correction is the mean
of what the ones before it left unexplained, drawn towards zero where few rows
support it. A fitted model is a small table, so it can be saved and joined.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dockflow.functions.bands import precipitation_band, temperature_band
from dockflow.functions.clock import hour_of_day

FACTORS = ["station_id", "hour", "temp_range", "precip_range"]
CORRECTIONS = [["station_id"], ["hour"], ["station_id", "hour"], ["temp_range", "precip_range"]]
# A correction counts as if so many more rows had shown none.
PRIOR_ROWS = 5


def with_factors(rows: DataFrame) -> DataFrame:
    """Add what a forecast depends on to rows with ``received_at`` and
    ``reading`` (the latest weather, or NULL)."""
    return rows.withColumns({
        "hour": hour_of_day(F.col("received_at")),
        "temp_range": F.when(F.col("reading").isNotNull(), temperature_band(F.col("reading.temperature"))),
        "precip_range": F.when(F.col("reading").isNotNull(), precipitation_band(F.col("reading.precipitation")))})


def fit(rows: DataFrame) -> DataFrame:
    """The model fitted to ``utilization_rate`` of ``rows``: one row per
    correction with its factors, and one with step -1 for the mean."""
    table = rows.agg(F.avg("utilization_rate").alias("value")).select(
        F.lit(-1).alias("step"), *[F.lit(None).cast("int" if f == "hour" else "string").alias(f) for f in FACTORS], "value")
    # Rows with the same factors get the same forecast, so sums of them do.
    cells = rows.groupBy(*FACTORS).agg(F.sum("utilization_rate").alias("total"), F.count(F.lit(1)).alias("n")).checkpoint()
    for step, keys in enumerate(CORRECTIONS):
        left = F.col("total") - F.col("n") * F.col("predicted_utilization")
        part = forecast(cells, table).groupBy(*keys).agg((F.sum(left) / (F.sum("n") + PRIOR_ROWS)).alias("value"))
        table = table.unionByName(part.withColumn("step", F.lit(step)), allowMissingColumns=True).checkpoint()
    return table


def forecast(rows: DataFrame, model: DataFrame) -> DataFrame:
    """``rows`` with ``predicted_utilization``; a station or weather that the
    model does not know gets no correction."""
    for step, keys in enumerate(CORRECTIONS):
        part = model.where(F.col("step") == step).select(
            *[F.col(k).alias(f"_{k}") for k in keys], F.col("value").alias(f"_value{step}"))
        same = reduce(lambda a, b: a & b, [F.col(k).eqNullSafe(F.col(f"_{k}")) for k in keys])
        rows = rows.join(part, same, "left").drop(*[f"_{k}" for k in keys])
    mean = model.where("step = -1").select("value").scalar()
    values = [f"_value{step}" for step in range(len(CORRECTIONS))]
    total = reduce(lambda a, b: a + b, [F.coalesce(v, F.lit(0.0)) for v in values], mean)
    return rows.withColumn("predicted_utilization", total).drop(*values)

"""Model jobs over the landed trip rows."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from meterflow import session
from meterflow.operators import forecast, models
from meterflow.sources.tables import read_table

log = logging.getLogger(__name__)


def pickup_hotspot_clusters(spark: SparkSession, data_dir: str, k: int = 8) -> DataFrame:
    """Hotspot clusters of valid pickup positions: centre and trips per cluster."""
    clusters, _ = models.hotspot_clusters(read_table(spark, data_dir, "trip_records"), k=k)
    return clusters


def fare_estimate_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fare model trained on 80% of usable trips; the held-out 20% with predictions."""
    _, scored = models.fare_model(read_table(spark, data_dir, "trip_records"))
    return scored


def hourly_demand_forecast(
    spark: SparkSession, data_dir: str, start: str = "2024-01-01", month: str = "2024-12-01", end: str = "2025-01-01"
) -> DataFrame:
    """Forecast of every hour from ``month`` to ``end``, learned from the pickups between ``start`` and ``month``.

    The model is stored before it is used, and its error and that of a plain mean are logged.
    """
    trips = read_table(spark, data_dir, "trip_records").select("pickup_datetime")
    past = forecast.hourly_series(trips, start, month).cache()
    hours = forecast.hourly_series(trips, month, end)
    path = session.run_dir(spark, "demand_model")
    found = forecast.predict(hours, forecast.learn(past, path))
    log.info("mean error %.3f, of the plain forecast %.3f", forecast.mean_error(found), forecast.mean_error(forecast.plain_forecast(hours, past)))
    past.unpersist()
    return found.select("hour_start", F.col("trips").alias("actual_trips"), "predicted_trips")

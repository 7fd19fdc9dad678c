"""Hourly demand forecast: how many trips each hour of a coming month brings."""

from __future__ import annotations

import logging

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

log = logging.getLogger(__name__)

#: Weeks after which an hour counts half in the mean of its weekday and hour; None weighs all alike.
HALF_LIVES = (None, 26, 13)
#: Last days of the learning time, on which the half-lives are compared.
TRIAL_DAYS = 28

MODEL = "weekday int, hour int, trips double, half_life int"


def hourly_series(trips: DataFrame, start: str, end: str) -> DataFrame:
    """``hour_start`` and ``trips`` for every clock hour from ``start`` to before ``end``, 0 where there are none.

    Trips are counted within each task first, so only hours are shuffled and joined.
    """
    first, after = (F.lit(t).cast("timestamp_ntz") for t in (start, end))
    pickup = F.col("pickup_datetime")
    counts = trips.where((pickup >= first) & (pickup < after)).groupBy(F.date_trunc("hour", pickup).cast("timestamp_ntz").alias("hour_start")).agg(F.count("*").alias("trips"))
    hours = trips.sparkSession.range(1).select(F.explode(F.sequence(first, after, F.expr("INTERVAL 1 HOUR"))).alias("hour_start"))
    return hours.where(F.col("hour_start") < after).join(counts, "hour_start", "left").select("hour_start", F.coalesce("trips", F.lit(0)).alias("trips"))


def _season() -> list[Column]:
    return [F.dayofweek("hour_start").alias("weekday"), F.hour("hour_start").alias("hour")]


def _levels(series: DataFrame, end: Column, half_life: int | None) -> DataFrame:
    """Mean trips of each weekday and hour, later weeks weighing more."""
    age = F.datediff(end, "hour_start") / 7
    weight = F.lit(1.0) if half_life is None else F.pow(F.lit(0.5), age / half_life)
    return series.groupBy(*_season()).agg((F.sum(F.col("trips") * weight) / F.sum(weight)).alias("trips"))


def predict(hours: DataFrame, model: DataFrame) -> DataFrame:
    """``hours`` with ``predicted_trips``; an hour of the week that was never seen gets 0."""
    levels = model.select("weekday", "hour", F.col("trips").alias("level"))
    found = hours.select("*", *_season()).join(levels, ["weekday", "hour"], "left")
    return found.select(*hours.columns, F.coalesce("level", F.lit(0.0)).alias("predicted_trips"))


def mean_error(forecast: DataFrame, actual: str = "trips") -> float:
    """Mean absolute difference of predicted and actual trips."""
    return forecast.agg(F.avg(F.abs(F.col("predicted_trips") - F.col(actual)))).first()[0] or 0.0


def learn(series: DataFrame, path: str) -> DataFrame:
    """Fit the model to an hourly series and store it at ``path``; returns the stored model.

    How fast the past fades is chosen by forecasting the last ``TRIAL_DAYS`` from what came before.
    """
    end = series.agg(F.max("hour_start")).first()[0]
    last = F.lit(end)
    split = last - F.expr(f"INTERVAL {TRIAL_DAYS} DAYS")
    before, trial = series.where(F.col("hour_start") <= split), series.where(F.col("hour_start") > split)
    errors = {half_life: mean_error(predict(trial, _levels(before, split, half_life))) for half_life in HALF_LIVES}
    best = min(errors, key=errors.get)
    log.info("mean error by half-life on the last %d days: %s", TRIAL_DAYS, errors)
    _levels(series, last, best).withColumn("half_life", F.lit(best).cast("int")).coalesce(1).write.parquet(path)
    return read_model(series.sparkSession, path)


def read_model(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.schema(MODEL).parquet(path)


def plain_forecast(hours: DataFrame, series: DataFrame) -> DataFrame:
    """The forecast to beat: each hour gets the mean of all hours with its weekday and hour of day."""
    return predict(hours, _levels(series, F.current_date(), None))

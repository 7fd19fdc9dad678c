"""Learned summaries of trips: pickup hotspots and a fare estimate.

Both use Spark ML estimators, which run each iteration as a distributed job over
the cached feature rows; nothing is collected to the driver but model
parameters (cluster centres, regression coefficients).
"""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.ml import Pipeline
from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import OneHotEncoder, VectorAssembler
from pyspark.ml.regression import LinearRegression
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from meterflow import session
from meterflow.functions import trips as fx


def valid_pickups(trips: DataFrame) -> DataFrame:
    """Pickup positions inside the city box."""
    return trips.where(fx.coordinates_in_bounds("pickup_latitude", "pickup_longitude")).select(
        "pickup_latitude", "pickup_longitude"
    )


def hotspot_clusters(trips: DataFrame, k: int = 8, max_iter: int = 30, seed: int = 7, tol: float = 1e-6):
    """Cluster valid pickup positions with k-means (Lloyd iterations, k-means|| start).

    Repeated positions are first collapsed to one weighted point each (a hash
    aggregate), which gives exactly the same centres as fitting every pickup
    while each iteration scans fewer rows. Returns (clusters, assignments): one
    row per cluster with its centre and trip count, and every distinct valid
    pickup position with its cluster and its number of trips.
    """
    positions = valid_pickups(trips).groupBy("pickup_latitude", "pickup_longitude").agg(
        F.count(F.lit(1)).cast("double").alias("trips")
    )
    points = VectorAssembler(inputCols=["pickup_latitude", "pickup_longitude"], outputCol="features").transform(positions)
    # Every k-means iteration is a pass over these partitions: size them to the data.
    points = points.coalesce(session.partitions_for(trips.select("pickup_latitude", "pickup_longitude")))
    points = points.persist(StorageLevel.MEMORY_AND_DISK)
    model = KMeans(
        k=k, maxIter=max_iter, seed=seed, tol=tol, featuresCol="features", predictionCol="cluster_id", weightCol="trips"
    ).fit(points)
    # The cache only serves the fit's iterations; the lazy results below
    # recompute their single pass from the (deterministic) lineage.
    points.unpersist()
    assigned = model.transform(points).select(
        "pickup_latitude", "pickup_longitude", F.col("cluster_id").cast("int"), F.col("trips").cast("bigint")
    )
    spark = trips.sparkSession
    centre_df = spark.createDataFrame(
        [(i, float(c[0]), float(c[1])) for i, c in enumerate(model.clusterCenters())],
        "cluster_id int, center_latitude double, center_longitude double",
    )
    counts = assigned.groupBy("cluster_id").agg(F.sum("trips").alias("trips"))
    clusters = centre_df.join(counts, "cluster_id", "left").select(
        "cluster_id", "center_latitude", "center_longitude", F.coalesce("trips", F.lit(0)).cast("bigint").alias("trips")
    )
    return clusters, assigned


FEATURES = ["trip_distance", "trip_duration_minutes", "pickup_hour", "pickup_day_of_week"]

def fare_training_rows(trips: DataFrame) -> DataFrame:
    """Every trip with known features and a known fare, however unusual."""
    p, d = "pickup_datetime", "dropoff_datetime"
    rows = trips.select(
        fx.trip_id(p, d).alias("trip_id"),
        F.col(p),
        F.col("trip_distance"),
        fx.trip_duration_minutes(p, d).alias("trip_duration_minutes"),
        F.hour(p).alias("pickup_hour"),
        F.dayofweek(p).alias("pickup_day_of_week"),
        F.col("fare_amount"),
        F.xxhash64(*[c for c in trips.columns if c != "file_path"]).alias("_row_hash"),
    )
    return rows.where(
        F.col(p).isNotNull()
        & F.col("trip_duration_minutes").isNotNull()
        & F.col("trip_distance").isNotNull()
        & ~F.isnan("trip_distance")
        & F.col("fare_amount").isNotNull()
        & ~F.isnan("fare_amount")
    )


def split_held_out(rows: DataFrame, percent: int = 20):
    """Deterministic train / held-out split by a hash of the row's values.

    The landing file is left out of the hash, so a trip repeated by a retried
    upload falls on the same side and never leaks from training into scoring.
    """
    bucket = F.pmod(F.col("_row_hash"), F.lit(100))
    return rows.where(bucket >= percent), rows.where(bucket < percent)


def fare_model(trips: DataFrame, held_out_percent: int = 20):
    """Fit a linear fare model on distance, duration, hour and weekday; score held-out trips.

    Hour and weekday are one-hot encoded; the fit uses a Huber loss so rare
    extreme fares do not pull the line. Returns (model, scored held-out rows).
    """
    train, test = split_held_out(fare_training_rows(trips), held_out_percent)
    encoder = OneHotEncoder(
        inputCols=["pickup_hour", "pickup_day_of_week"], outputCols=["hour_vec", "weekday_vec"], handleInvalid="keep"
    )
    # Distance and duration enter within the range that nearly all training trips span, so
    # a meter left running for a day cannot bend the line; the trip itself is still scored.
    names = {"trip_distance": "distance_feature", "trip_duration_minutes": "duration_feature"}
    bounds = train.approxQuantile(list(names), [0.005, 0.995], 0.001)
    bounds = {new: (F.greatest(F.least(F.col(old), F.lit(b[1])), F.lit(b[0])) if b else F.col(old)) for (old, new), b in zip(names.items(), bounds, strict=True)}
    train, test = train.withColumns(bounds), test.withColumns(bounds)
    assembler = VectorAssembler(
        inputCols=["distance_feature", "duration_feature", "hour_vec", "weekday_vec"], outputCol="features"
    )
    # Huber loss: a few extreme fares (refund corrections, keyed-in 9,999s) would
    # otherwise dominate a squared-error fit.
    reg = LinearRegression(
        featuresCol="features", labelCol="fare_amount", predictionCol="predicted_fare",
        loss="huber", epsilon=1.35, regParam=0.0, maxIter=100,
    )
    model = Pipeline(stages=[encoder, assembler, reg]).fit(train)
    scored = model.transform(test).select(
        "trip_id", "pickup_datetime", *FEATURES, "fare_amount", "predicted_fare"
    )
    return model, scored


def regression_metrics(scored: DataFrame, baseline: float | None = None) -> DataFrame:
    """Held-out RMSE, MAE and R² of a scored set in one aggregate, plus the MAE of
    always predicting ``baseline`` (for example the training median)."""
    err = F.col("predicted_fare") - F.col("fare_amount")
    base = F.lit(baseline if baseline is not None else 0.0) - F.col("fare_amount")
    stats = scored.agg(
        F.count(F.lit(1)).alias("n"),
        F.sqrt(F.avg(err * err)).alias("rmse"),
        F.avg(F.abs(err)).alias("mae"),
        F.avg(F.abs(base)).alias("baseline_mae"),
        F.sum(err * err).alias("sse"),
        F.variance("fare_amount").alias("var"),
    )
    return stats.select(
        "n", "rmse", "mae", "baseline_mae", (1 - F.col("sse") / ((F.col("n") - 1) * F.col("var"))).alias("r2")
    )


__all__ = ["hotspot_clusters", "fare_model", "regression_metrics"]

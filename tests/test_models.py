"""Model jobs checked against brute force and held-out accuracy."""

import numpy as np
from pyspark.sql import functions as F

from meterflow.operators import models
from meterflow.sources.tables import read_table


def test_hotspots_assign_every_point_to_its_nearest_centre(spark, sf0001):
    trips = read_table(spark, sf0001, "trip_records")
    clusters, assigned = models.hotspot_clusters(trips, k=5)
    rows = clusters.collect()
    centres = {r["cluster_id"]: (r["center_latitude"], r["center_longitude"]) for r in rows}
    pts = assigned.collect()
    assert sum(r["trips"] for r in rows) == sum(r["trips"] for r in pts) == models.valid_pickups(trips).count()
    c = np.array([centres[i] for i in sorted(centres)])
    for r in pts:
        d = ((c - np.array([r["pickup_latitude"], r["pickup_longitude"]])) ** 2).sum(axis=1)
        assert d[r["cluster_id"]] <= d.min() + 1e-12
    for i, (lat, lon) in centres.items():
        members = [(r["pickup_latitude"], r["pickup_longitude"], r["trips"]) for r in pts if r["cluster_id"] == i]
        if members:
            m = np.array(members)
            mean = (m[:, :2] * m[:, 2:3]).sum(axis=0) / m[:, 2].sum()
            assert np.allclose(mean, (lat, lon), atol=1e-3)


def test_fare_model_beats_a_constant_on_held_out_trips(spark, sf001):
    trips = read_table(spark, sf001, "trip_records")
    model, scored = models.fare_model(trips)
    train, _ = models.split_held_out(models.fare_training_rows(trips))
    median = train.approxQuantile("fare_amount", [0.5], 0.0)[0]
    # A keyed-in 99,999 is an error for any model, so errors are compared on trips that can be right.
    plausible = scored.where(F.col("trip_distance").between(0, 200) & F.col("fare_amount").between(0, 10000))
    m = models.regression_metrics(plausible, median).first()
    assert m["n"] > 100
    assert m["mae"] < 0.8 * m["baseline_mae"]


def test_held_out_split_is_disjoint_and_repeatable(spark, sf001):
    rows = models.fare_training_rows(read_table(spark, sf001, "trip_records"))
    train, test = models.split_held_out(rows)
    assert train.count() + test.count() == rows.count()
    assert test.count() == models.split_held_out(rows)[1].count()


def test_unusual_trips_are_scored_too(spark, sf001):
    trips = read_table(spark, sf001, "trip_records")
    _, scored = models.fare_model(trips)
    _, held_out = models.split_held_out(models.fare_training_rows(trips))
    assert scored.count() == held_out.count()
    assert scored.where("trip_distance > 200 OR fare_amount < 0 OR fare_amount > 10000").count() > 0

"""The demand forecast against the plain one, and that the forecast month can't leak into it."""

import datetime as dt

from meterflow.operators import forecast
from meterflow.plans import models
from meterflow.sources.tables import read_table


def test_forecast_is_near_the_plain_one_and_never_sees_its_month(spark, sf001, tmp_path):
    found = models.hourly_demand_forecast(spark, sf001).collect()
    trips = read_table(spark, sf001, "trip_records")
    assert [r.hour_start for r in sorted(found)] == [dt.datetime(2024, 12, 1) + dt.timedelta(hours=i) for i in range(744)]
    assert sum(r.actual_trips for r in found) == trips.where("date_format(pickup_datetime, 'yyyy-MM') = '2024-12'").count()
    past, hours = forecast.hourly_series(trips, "2024-01-01", "2024-12-01"), forecast.hourly_series(trips, "2024-12-01", "2025-01-01")
    assert past.count() == 335 * 24
    plain = forecast.mean_error(forecast.plain_forecast(hours, past))
    error = sum(abs(r.predicted_trips - r.actual_trips) for r in found) / len(found)
    assert all(r.predicted_trips >= 0 for r in found) and error <= 1.1 * plain

    trips.where("month(pickup_datetime) < 12").write.parquet(f"{tmp_path}/trip_records.parquet")
    without = models.hourly_demand_forecast(spark, str(tmp_path)).collect()
    assert {r.hour_start: r.predicted_trips for r in without} == {r.hour_start: r.predicted_trips for r in found}
    assert {r.actual_trips for r in without} == {0}


def test_weekly_pattern_and_an_empty_table(spark, tmp_path):
    trips = spark.sql("SELECT explode(sequence(timestamp_ntz'2024-03-04 08:30:00', timestamp_ntz'2024-06-24 08:30:00', interval 7 day)) AS pickup_datetime")
    series = forecast.hourly_series(trips.union(trips), "2024-03-01", "2024-07-01")
    model = forecast.learn(series, f"{tmp_path}/model")
    hours = forecast.hourly_series(trips, "2024-07-01", "2024-07-08")
    assert {(r.hour_start, r.predicted_trips) for r in forecast.predict(hours, model).collect() if r.predicted_trips} == {(dt.datetime(2024, 7, 1, 8), 2.0)}
    empty = forecast.learn(forecast.hourly_series(trips.limit(0), "2024-03-01", "2024-07-01"), f"{tmp_path}/empty")
    assert forecast.mean_error(forecast.predict(hours, empty)) == 0

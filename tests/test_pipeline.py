"""The monthly job, Parquet layout, catalog and landing-zone reads, on small folders."""

import glob
import os
import tempfile

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from meterflow.operators.enrich import enrich_trips
from meterflow.plans import trip_etl as etl
from meterflow.schemas import ENRICHED_SCHEMA, PARTITION_COLUMNS, RAW_COLUMNS, RAW_SCHEMA, TRIP_RECORD_COLUMNS
from meterflow.sources import catalog, csv, parquet
from meterflow.sources.tables import read_table


def fresh():
    return tempfile.mkdtemp(prefix="run-", dir="/tmp")


def period(trips, y, m):
    return trips.where(F.col("file_path").startswith(f"landing/{y:04d}/{m:02d}/"))


def plan_text(df):
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.fixture(scope="module")
def odd_trips(spark, odd):
    return read_table(spark, odd, "trip_records")


@pytest.fixture(scope="module")
def landed(spark, odd_trips):
    root = fresh() + "/landing"
    csv.land_csv(odd_trips, root)
    return root


def test_land_csv_round_trip_keeps_nulls_nan_and_repeats(spark, odd_trips, landed):
    back = csv.read_landed(spark, landed).drop("period")
    src = odd_trips.select(*RAW_COLUMNS)
    assert back.count() == src.count()
    assert back.exceptAll(src).count() == 0 and src.exceptAll(back).count() == 0


def test_trip_etl_writes_every_row_once(spark, odd_trips, landed):
    out = fresh() + "/processed"
    report = etl.run_trip_etl(spark, landed, out, 2024, 5)
    rows = period(odd_trips, 2024, 5)
    assert report.rows_in == rows.count() == report.rows_written + report.rows_side
    assert report.null_counts["pickup_datetime"] == rows.where(F.col("pickup_datetime").isNull()).count()
    assert report.nan_counts["fare_amount_nan"] == rows.where(F.isnan("fare_amount")).count()
    expected = enrich_trips(rows)
    got = etl.read_run_output(spark, report)
    assert got.exceptAll(expected).count() == 0 and expected.exceptAll(got).count() == 0
    side = parquet.read_processed(spark, report.side_path)
    assert side.where(F.col("pickup_time_utc").isNull()).count() == rows.where(F.col("pickup_datetime").isNull()).count()


def test_files_are_sorted_by_pickup_within_each_date(spark, landed):
    out = fresh() + "/processed"
    etl.run_trip_etl(spark, landed, out, 2024, 12)
    files = glob.glob(f"{out}/year=*/month=*/date=*/*.parquet")
    assert files
    for f in files:
        times = pq.read_table(f, columns=["pickup_time_utc"]).column(0).to_pylist()
        assert times == sorted(times), f


def test_rerun_is_idempotent_and_other_months_survive(spark, landed):
    out = fresh() + "/processed"
    etl.run_trip_etl(spark, landed, out, 2024, 5)
    first = parquet.read_processed(spark, out).count()
    etl.run_trip_etl(spark, landed, out, 2024, 6)
    may = parquet.read_processed(spark, out).where("year = 2024 AND month = 5").count()
    assert may == first
    etl.run_trip_etl(spark, landed, out, 2024, 5)
    assert parquet.read_processed(spark, out).where("year = 2024 AND month = 5").count() == first


def write_text(path, lines):
    os.makedirs(os.path.dirname(path), exist_ok=True)
    with open(path, "w") as fh:
        fh.write("\n".join(lines) + "\n")


def test_missing_required_columns_fail_in_order(spark):
    # A made-up landing file whose header lacks two required names.
    root = fresh() + "/landing"
    header = [c for c in RAW_COLUMNS if c not in ("tip_amount", "pickup_latitude")]
    write_text(f"{root}/2024/01/a.csv", [",".join(header), ",".join(["1"] * len(header))])
    with pytest.raises(ValueError, match=r"\['pickup_latitude', 'tip_amount'\]"):
        etl.run_trip_etl(spark, root, fresh(), 2024, 1)


def test_reordered_and_extra_columns_bind_by_name(spark):
    # Two made-up landing files: the standard header, and one with an extra
    # leading column and latitude before longitude.
    root = fresh() + "/landing"
    std = ",".join(RAW_COLUMNS)
    swapped = ["vendor_id"] + RAW_COLUMNS[:2] + ["pickup_latitude", "pickup_longitude", "dropoff_latitude", "dropoff_longitude"] + RAW_COLUMNS[6:]
    write_text(f"{root}/2024/01/std.csv", [std, "2024-01-04 19:02:11,2024-01-04 19:31:40,-74.11,40.61,-73.82,40.88,1,19.4,61,0,68.3"])
    write_text(f"{root}/2024/01/swapped.csv", [",".join(swapped), "2,2024-01-27 03:15:09,2024-01-27 03:21:00,40.52,-74.22,40.55,-74.19,2,1.7,9,4,13"])
    df = csv.read_period(spark, root, 2024, 1).orderBy("pickup_datetime").collect()
    assert [(r["pickup_longitude"], r["pickup_latitude"]) for r in df] == [(-74.11, 40.61), (-74.22, 40.52)]
    assert [r["passenger_count"] for r in df] == [1, 2]


def test_missing_period_folder_is_path_not_found(spark):
    with pytest.raises(Exception, match="PATH_NOT_FOUND"):
        csv.read_period(spark, fresh(), 2024, 1)


def test_enrichment_has_no_python_udf(spark, odd_trips):
    text = plan_text(enrich_trips(odd_trips))
    assert "BatchEvalPython" not in text and "ArrowEvalPython" not in text
    assert "WholeStageCodegen" in text or "*(" in text


@pytest.fixture(scope="module")
def processed_root(spark, odd):
    root = fresh() + "/processed"
    parquet.write_partitioned(read_table(spark, odd, "processed_trips"), root, overwrite="static")
    return root


def test_pruned_scan_reads_only_its_partitions(spark, odd, processed_root):
    df = parquet.scan_date_range(spark, processed_root, "2023-12-25", "2024-01-07")
    plan = plan_text(df)
    assert "PartitionFilters: [" in plan and "date" in plan.split("PartitionFilters: [", 1)[1].split("]", 1)[0]
    src = read_table(spark, odd, "processed_trips").where(F.col("date").between("2023-12-25", "2024-01-07"))
    assert df.exceptAll(src).count() == 0 and src.exceptAll(df).count() == 0


def test_null_keys_read_back_as_null(spark, odd, processed_root):
    src = read_table(spark, odd, "processed_trips").where(F.col("date").isNull()).count()
    assert src > 0
    assert parquet.read_processed(spark, processed_root).where(F.col("date").isNull()).count() == src


def test_catalog_sync_adds_and_drops_partitions(spark, odd, processed_root):
    catalog.register_table(spark, "processed_sync_test", processed_root, ENRICHED_SCHEMA, PARTITION_COLUMNS)
    catalog.sync_partitions(spark, "processed_sync_test")
    parts = catalog.list_partitions(spark, "processed_sync_test").count()
    expected = read_table(spark, odd, "processed_trips").select(*PARTITION_COLUMNS).distinct().count()
    assert parts == expected
    victim = sorted(glob.glob(f"{processed_root}/year=2024/month=1/date=*"))[0]
    parked = fresh() + "/parked"
    os.rename(victim, parked)
    catalog.sync_partitions(spark, "processed_sync_test")
    assert catalog.list_partitions(spark, "processed_sync_test").count() == parts - 1
    os.rename(parked, victim)
    catalog.sync_partitions(spark, "processed_sync_test")
    assert catalog.list_partitions(spark, "processed_sync_test").count() == parts
    assert spark.sql("SELECT count(*) FROM processed_sync_test").first()[0] == read_table(spark, odd, "processed_trips").count()


def test_schema_evolution_reads_old_files_with_nulls(spark, odd_trips):
    root = fresh() + "/files"
    old_cols = [c for c in TRIP_RECORD_COLUMNS if c != "airport_fee"]
    period(odd_trips, 2024, 2).select(*old_cols).coalesce(1).write.parquet(root + "/old")
    period(odd_trips, 2024, 8).coalesce(1).write.parquet(root + "/new")
    merged = catalog.read_merged_parquet(spark, root + "/*", TRIP_RECORD_COLUMNS)
    assert merged.columns == TRIP_RECORD_COLUMNS
    old = merged.where(F.col("file_path").startswith("landing/2024/02/"))
    assert old.where(F.col("airport_fee").isNotNull()).count() == 0
    catalog.register_table(spark, "evolving_files", root + "/old", odd_trips.select(*old_cols).schema)
    assert catalog.add_new_columns(spark, "evolving_files", merged.schema) == ["airport_fee"]
    assert spark.table("evolving_files").columns == TRIP_RECORD_COLUMNS


def test_csv_view_sees_new_files_after_refresh(spark, odd_trips):
    root = fresh() + "/landing"
    csv.land_csv(period(odd_trips, 2024, 1), root)
    csv.create_csv_view(spark, "landed_view_test", root, RAW_SCHEMA)
    before = spark.sql("SELECT count(*) FROM landed_view_test").first()[0]
    csv.land_csv(period(odd_trips, 2024, 2), root)
    csv.create_csv_view(spark, "landed_view_test", root, RAW_SCHEMA)
    after = spark.sql("SELECT count(*) FROM landed_view_test").first()[0]
    assert before == period(odd_trips, 2024, 1).count()
    assert after == before + period(odd_trips, 2024, 2).count()


def test_backfill_replaces_earlier_output(spark, odd, landed):
    out = fresh() + "/processed"
    parquet.write_partitioned(read_table(spark, odd, "processed_trips"), out, overwrite="static")
    result = etl.run_backfill(spark, landed, out)
    src = enrich_trips(read_table(spark, odd, "trip_records"))
    assert result.count() == src.count()
    assert result.exceptAll(src).count() == 0


def test_dirty_csv_corrupt_records(spark):
    from pyspark.sql import types as T

    root = fresh()
    # Made-up dirty lines: a bad timestamp, a missing field, an extra field, an empty int and NaN.
    write_text(f"{root}/dirty.csv", ["t,n,v", "2023-05-01 01:02:03,1,1.5", "bad,2,2.5", "2023-05-01 01:02:03,3",
                                     "2023-05-01 01:02:03,4,4.5,extra", "2023-05-01 01:02:03,,NaN"])
    schema = T.StructType([T.StructField("t", T.TimestampNTZType()), T.StructField("n", T.IntegerType()),
                           T.StructField("v", T.DoubleType())])
    rows = sorted(csv.read_by_header(spark, [f"{root}/dirty.csv"], schema).collect(), key=lambda r: str(r["corrupt_line"]))
    corrupt = {r["corrupt_line"] for r in rows if r["corrupt_line"] is not None}
    assert corrupt == {"bad,2,2.5", "2023-05-01 01:02:03,3", "2023-05-01 01:02:03,4,4.5,extra"}
    clean = [r for r in rows if r["corrupt_line"] is None]
    assert len(clean) == 2 and any(r["n"] is None and r["v"] != r["v"] for r in clean)


def test_register_table_repoints_to_a_new_folder(spark, odd_trips):
    a, b = fresh() + "/a", fresh() + "/b"
    period(odd_trips, 2024, 1).write.parquet(a)
    period(odd_trips, 2024, 2).write.parquet(b)
    catalog.register_table(spark, "repoint_test", a, odd_trips.schema)
    catalog.register_table(spark, "repoint_test", b, odd_trips.schema)
    assert spark.table("repoint_test").count() == period(odd_trips, 2024, 2).count()


def test_period_is_required(spark):
    with pytest.raises(ValueError, match="period"):
        etl.run_trip_etl(spark, fresh(), fresh(), None, None)


def test_session_clock_is_pinned_to_utc(spark):
    from meterflow import session

    spark.conf.set("spark.sql.session.timeZone", "America/Los_Angeles")
    session.prepare(spark)
    assert spark.conf.get("spark.sql.session.timeZone") == "UTC"


def test_persistent_view_over_a_catalog_table(spark, odd_trips):
    root = fresh() + "/trips"
    period(odd_trips, 2024, 3).write.parquet(root)
    catalog.register_table(spark, "march_trips", root, odd_trips.schema)
    catalog.publish_persistent_view(spark, "march_fares", "SELECT file_path, fare_amount FROM march_trips")
    assert spark.table("march_fares").count() == period(odd_trips, 2024, 3).count()


def test_csv_view_with_another_delimiter(spark):
    from pyspark.sql import types as T

    root = fresh()
    # A made-up semicolon-separated file.
    write_text(f"{root}/x/a.csv", ["a;b", "1;2.5", "3;"])
    schema = T.StructType([T.StructField("a", T.IntegerType()), T.StructField("b", T.DoubleType())])
    csv.create_csv_view(spark, "semicolon_view", root, schema, delimiter=";")
    assert sorted(tuple(r) for r in spark.sql("SELECT * FROM semicolon_view").collect()) == [(1, 2.5), (3, None)]


def test_static_overwrite_replaces_the_whole_root(spark, odd_trips, landed):
    out = fresh() + "/processed"
    etl.run_trip_etl(spark, landed, out, 2024, 6)
    report = etl.run_trip_etl(spark, landed, out, 2024, 5, overwrite="static")
    table = parquet.read_processed(spark, out)
    rows = period(odd_trips, 2024, 5)
    assert report.rows_in == rows.count() == table.count()
    assert table.exceptAll(enrich_trips(rows)).count() == 0


def test_a_busy_date_is_split_over_sorted_disjoint_files(spark, odd):
    out = fresh() + "/processed"
    enriched = enrich_trips(read_table(spark, odd, "trip_records"))
    parquet.write_partitioned(enriched, out, overwrite="static", num_partitions=64)
    files = sorted(glob.glob(f"{out}/year=2024/month=12/date=2024-12-31/*.parquet"))
    assert len(files) > 1
    ranges = []
    for f in files:
        times = pq.read_table(f, columns=["pickup_time_utc"]).column(0).to_pylist()
        assert times == sorted(times)
        ranges.append((times[0], times[-1]))
    ranges.sort()
    assert all(a[1] <= b[0] for a, b in zip(ranges, ranges[1:]))


def test_gzipped_landing_files_are_read_by_header(spark):
    import gzip

    root = fresh() + "/landing"
    os.makedirs(f"{root}/2024/01")
    # A made-up gzipped landing file with latitude before longitude.
    header = RAW_COLUMNS[:2] + ["pickup_latitude", "pickup_longitude"] + RAW_COLUMNS[4:]
    line = "2024-01-09 13:40:00,2024-01-09 13:58:30,40.83,-73.88,-73.79,40.64,3,14.2,48,7,55"
    with gzip.open(f"{root}/2024/01/a.csv.gz", "wt") as fh:
        fh.write(",".join(header) + "\n" + line + "\n")
    row = csv.read_period(spark, root, 2024, 1).first()
    assert (row["pickup_latitude"], row["pickup_longitude"], row["total_amount"]) == (40.83, -73.88, 55.0)


def test_rows_without_a_period_folder_are_an_error(spark, sf0001):
    rows = read_table(spark, sf0001, "trip_records").limit(3).withColumn("file_path", F.lit("elsewhere/a.csv"))
    with pytest.raises(ValueError, match="3 rows"):
        csv.land_csv(rows, fresh() + "/landing")


def test_a_landing_object_stays_one_file(spark, sf0001):
    rows = read_table(spark, sf0001, "trip_records")
    spark.conf.set("spark.sql.files.maxRecordsPerFile", 10)
    try:
        staged = csv.land_files(rows, fresh() + "/landing", RAW_COLUMNS)
    finally:
        spark.conf.unset("spark.sql.files.maxRecordsPerFile")
    assert csv.read_by_header(spark, [*staged.values()]).count() == rows.count()


# Made-up lines of one trip: quoted and reordered names, a passenger count as a decimal, unpadded times.
PLAIN = [",".join(RAW_COLUMNS), "2024-03-05 07:04:09,2024-03-05 07:20:00,-73.91,40.71,-73.95,40.66,1,4.2,17.5,3,22"]
LOOSE = [",".join(f'"{c}"' for c in reversed(RAW_COLUMNS)), "22.0,3,17.5,4.2,1.0,40.66,-73.95,40.71,-73.91,2024-3-5 7:20:00,2024-3-5 7:4:9"]


def test_loosely_written_files_read_alike_in_batch_and_view(spark):
    root = fresh() + "/landing"
    write_text(f"{root}/2024/03/plain.csv", PLAIN)
    write_text(f"{root}/2024/03/loose.csv", LOOSE)
    batch = csv.read_period(spark, root, 2024, 3)
    csv.create_csv_view(spark, "loose_view", root)
    for rows in (batch.select(*RAW_COLUMNS), spark.table("loose_view")):
        first, second = rows.collect()
        assert first == second and first["passenger_count"] == 1 and first["pickup_datetime"] is not None
    assert batch.where(F.col("corrupt_line").isNotNull()).count() == 0


def test_corrupt_lines_are_counted_and_kept(spark):
    root, out = fresh() + "/landing", fresh() + "/processed"
    # A made-up junk fare and a made-up short line.
    write_text(f"{root}/2024/03/a.csv", [*PLAIN, PLAIN[1].replace("17.5", "n/a"), "2024-03-06 08:00:00,x"])
    report = etl.run_trip_etl(spark, root, out, 2024, 3)
    assert (report.rows_in, report.rows_corrupt, report.rows_written) == (3, 2, 3)


@pytest.mark.parametrize("tables", ["odd", "sf0001"])
def test_a_merged_date_is_replaced_under_every_key(spark, request, tables):
    data = request.getfixturevalue(tables)
    root, out = fresh() + "/landing", fresh() + "/processed"
    old = read_table(spark, data, "processed_trips")
    parquet.write_partitioned(old, out, overwrite="static")
    csv.land_csv(period(read_table(spark, data, "trip_records"), 2024, 1), root)
    report = etl.run_trip_etl(spark, root, out, 2024, 1)
    merged = parquet.read_processed(spark, out)
    kept = old.where(F.col("date").isNull() | ~F.col("date").isin(report.dates))
    assert merged.count() == kept.count() + report.rows_written
    assert kept.exceptAll(merged).count() == 0


def test_audit_shows_lost_rows(spark, odd_trips):
    from meterflow.operators.quality import row_count_audit

    root, out = fresh() + "/landing", fresh() + "/processed"
    trips = period(odd_trips, 2024, 1).unionByName(period(odd_trips, 2024, 2))
    csv.land_csv(trips, root)
    for month in (1, 2):
        etl.run_trip_etl(spark, root, out, 2024, month)
    audit = row_count_audit(trips, etl.stored_rows_by_period(spark, out))
    assert audit.count() == 2 and audit.where("rows_in != rows_out").count() == 0
    os.rename(sorted(glob.glob(f"{out}/year=2024/month=2/date=*"))[0], fresh() + "/lost")
    spark.catalog.refreshByPath(out)
    audit = row_count_audit(trips, etl.stored_rows_by_period(spark, out))
    assert [r["month"] for r in audit.where("rows_in > rows_out").collect()] == [2]


def test_audit_takes_each_path_apart_once(spark, odd_trips):
    from meterflow.operators.quality import row_count_audit

    stored = spark.createDataFrame([(2024, 1, 1)], "year int, month int, rows bigint")
    plan = row_count_audit(odd_trips, stored)._jdf.queryExecution().optimizedPlan().toString()
    below = plan[plan.index("Aggregate [file_path"):].split("\n", 1)[1]
    assert "regexp_extract" in plan and "regexp_extract" not in below


def test_a_failed_run_leaves_no_staging_folder(spark, landed):
    from meterflow import session

    before = set(glob.glob(f"{session.shared_dir(spark).removeprefix('file:')}/trip-etl-*"))
    blocked = fresh() + "/file"
    write_text(blocked, ["not a folder"])
    with pytest.raises(Exception):
        etl.run_trip_etl(spark, landed, blocked, 2024, 1)
    assert set(glob.glob(f"{session.shared_dir(spark).removeprefix('file:')}/trip-etl-*")) == before

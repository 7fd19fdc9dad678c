"""The command-line job runner, and the catalog and mart jobs it starts."""

import json

import pytest
from pyspark.sql import functions as F

from meterflow.__main__ import main, parser
from meterflow.plans import revenue_mart
from meterflow.schemas import PARTITION_SCHEMA
from meterflow.sources import catalog, csv, parquet, textfeed
from meterflow.sources.tables import read_table


def test_trip_etl_arguments():
    args = parser().parse_args(["trip-etl", "--landing", "l", "--output", "o", "--year", "2024", "--month", "1"])
    assert (args.job, args.year, args.month, args.overwrite) == ("trip-etl", 2024, 1, "dynamic")


def test_the_period_is_required():
    with pytest.raises(SystemExit):
        parser().parse_args(["trip-etl", "--landing", "l", "--output", "o"])


def test_mart_arguments():
    args = parser().parse_args(["mart", "--trips", "t", "--table-path", "p"])
    assert (args.job, args.trips, args.table_path) == ("mart", "t", "p")


def test_jobs_run_from_landing_to_catalog(spark, sf0001, tmp_path, capsys):
    rows = read_table(spark, sf0001, "trip_records").where("file_path LIKE 'landing/2024/01/%'")
    landing, out = str(tmp_path / "landing"), str(tmp_path / "processed")
    csv.land_csv(rows, landing)
    assert main(["trip-etl", "--landing", landing, "--output", out, "--year", "2024", "--month", "1"]) == 0
    assert json.loads(capsys.readouterr().out)["rows_in"] == rows.count()
    assert main(["catalog", "--table", "cli_trips", "--path", out]) == 0
    assert spark.table("cli_trips").count() == parquet.read_processed(spark, out).count() > 0
    assert main(["mart", "--landing", landing, "--table-path", str(tmp_path / "mart")]) == 0
    assert json.loads(capsys.readouterr().out)["days"] == rows.select(F.to_date("pickup_datetime")).distinct().count()


def test_a_vanished_folder_deprecates_its_table(spark, sf0001, tmp_path):
    path = tmp_path / "processed"
    parquet.write_partitioned(read_table(spark, sf0001, "processed_trips"), str(path))
    catalog.refresh_table(spark, "vanishing_trips", str(path), PARTITION_SCHEMA)
    path.rename(tmp_path / "elsewhere")
    catalog.refresh_table(spark, "vanishing_trips", str(path), PARTITION_SCHEMA)
    assert spark.sql("SHOW TBLPROPERTIES vanishing_trips").where("key = 'deprecated'").count() == 1


def test_mart_from_text_counts_readable_lines_and_keeps_the_rest_apart(spark, sf0001, tmp_path):
    lines = read_table(spark, sf0001, "landing_lines")
    daily, aside = str(tmp_path / "daily"), str(tmp_path / "aside")
    mart = revenue_mart.build_mart_from_lines(spark, lines, daily, aside)
    trips, corrupt = mart.agg(F.sum("total_trips")).first()[0], spark.read.parquet(aside).count()
    assert corrupt > 0 and trips + corrupt == textfeed.parse_lines(lines).count()
    assert spark.table(revenue_mart.CSV_STAGING_VIEW).count() == trips
    with pytest.raises(ValueError, match="corrupt lines"):
        revenue_mart.build_mart_from_lines(spark, lines, daily, aside, strict=True)
    assert spark.table(revenue_mart.CSV_MART_TABLE).agg(F.sum("total_trips")).first()[0] == trips


def test_the_staging_view_shows_files_that_land_later(spark, sf0001, tmp_path):
    lines, landed = read_table(spark, sf0001, "landing_lines"), str(tmp_path / "lines")
    late = F.col("file_path").startswith("landing/2024/12/")
    lines.where(~late).write.parquet(landed)
    revenue_mart.build_mart_from_lines(spark, spark.read.parquet(landed), str(tmp_path / "daily"), str(tmp_path / "aside"))
    before = spark.table(revenue_mart.CSV_STAGING_VIEW).count()
    lines.where(late).write.mode("append").parquet(landed)
    spark.catalog.refreshTable(revenue_mart.CSV_STAGING_VIEW)
    readable = textfeed.parse_lines(lines).where(~F.col("is_corrupt"))
    assert before < spark.table(revenue_mart.CSV_STAGING_VIEW).count() == readable.count()

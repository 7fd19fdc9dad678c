"""Session helpers: work folders, partition sizing and temporary settings."""

import os

from meterflow import session
from meterflow.sources.tables import read_table


def test_run_dirs_are_new_folders_under_the_shared_folder(spark):
    a, b = session.run_dir(spark, "x"), session.run_dir(spark, "x")
    assert a != b
    assert a.startswith(session.shared_dir(spark)) and b.startswith(session.shared_dir(spark))


def test_partition_count_follows_input_size(spark):
    trips = read_table(spark, os.path.join(os.environ["TEST_DATA_DIR"], "sf0.1"), "trip_records")
    floor = min(spark.sparkContext.defaultParallelism, int(spark.conf.get("spark.sql.shuffle.partitions")))
    assert session.partitions_for(trips) == floor
    assert session.partitions_for(trips, target_bytes=64 * 1024) > floor


def test_shuffle_setting_is_restored(spark):
    before = spark.conf.get("spark.sql.shuffle.partitions")
    with session.shuffle_partitions(spark, 3):
        assert spark.conf.get("spark.sql.shuffle.partitions") == "3"
    assert spark.conf.get("spark.sql.shuffle.partitions") == before
    with session.shuffle_partitions(spark, None):
        assert spark.conf.get("spark.sql.shuffle.partitions") == before


def test_partition_count_of_a_join_follows_its_inputs(spark):
    data = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.1")
    trips = read_table(spark, data, "trip_records")
    files = read_table(spark, data, "landing_files")
    joined = trips.join(files, "file_path")
    alone = session.partitions_for(trips, target_bytes=64 * 1024)
    assert alone <= session.partitions_for(joined, target_bytes=64 * 1024) <= alone + 2

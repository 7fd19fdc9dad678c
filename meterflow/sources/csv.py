"""Landing-zone CSV: write rows into ``landing/YYYY/MM`` folders and read them back.

Fields are bound to columns by the header name of each file, not by position, and are
read as text and then typed by the same parsers as the text feed. So files with reordered,
quoted or extra columns load correctly, ``1.0`` is a passenger count, and a value that does
not convert is NULL with its line kept for review.
"""

from __future__ import annotations

import csv as text_csv
import uuid
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from meterflow import session
from meterflow.functions import parsing as px
from meterflow.functions.trips import TIME_FORMAT
from meterflow.schemas import RAW_COLUMNS, RAW_SCHEMA
from meterflow.sources import fs

CSV_OPTIONS = {
    "header": "true",
    "timestampNTZFormat": TIME_FORMAT,
    "timestampFormat": TIME_FORMAT,
    "nullValue": "",
    "nanValue": "NaN",
    "mode": "PERMISSIVE",
}

CORRUPT_COLUMN = "corrupt_line"


def period_path(landing_root: str, year: int, month: int) -> str:
    """Folder of one landing period, ``{root}/YYYY/MM``."""
    return f"{landing_root.rstrip('/')}/{int(year):04d}/{int(month):02d}"


def _period_parts(path_col: str = "file_path"):
    pattern = r"(^|/)landing/([0-9]{4})/([0-9]{2})/"
    return F.regexp_extract(F.col(path_col), pattern, 2), F.regexp_extract(F.col(path_col), pattern, 3)


def land_csv(df: DataFrame, landing_root: str, columns: list[str] = RAW_COLUMNS, path_col: str = "file_path") -> list[str]:
    """Write each row as header CSV into the period folder named by its landing path.

    Rows whose ``path_col`` names ``landing/YYYY/MM/...`` land in
    ``{landing_root}/YYYY/MM/``. Timestamps are written as ``yyyy-MM-dd HH:mm:ss``,
    NULL as an empty field and NaN as ``NaN``. One distributed write stages all
    periods; the finished files are then renamed into their period folders.
    Returns the period folders written.
    """
    spark = df.sparkSession
    session.prepare(spark)
    root = landing_root.rstrip("/")
    year, month = _period_parts(path_col)
    objects = df.groupBy(path_col).agg(F.count(F.lit(1)).alias("rows"))
    if lost := objects.where(F.col(path_col).isNull() | (year == "")).agg(F.sum("rows")).first()[0]:
        raise ValueError(f"{lost} rows name no landing/YYYY/MM/ folder in {path_col}")
    # Range-partitioned by path so each task covers a contiguous slice of one or two periods (few
    # files per folder); a very large object splits across tasks by time, and rows of equal
    # time by their values. Paths are taken apart only then, as rows are read twice before.
    rows = df.select(*columns, F.col(path_col).alias("_object"))
    order = ["_object"] + [c for c in ("pickup_datetime",) if c in columns]
    spread = rows.repartitionByRange(session.partitions_for(df), *order, F.xxhash64(*columns))
    year, month = _period_parts("_object")
    staged = spread.select(*columns, year.alias("_y"), month.alias("_m"))
    staging = f"{root}/_staging-{uuid.uuid4().hex[:12]}"
    written, moves = [], []
    try:
        staged.write.options(**CSV_OPTIONS).partitionBy("_y", "_m").csv(staging)
        for ydir in fs.list_dirs(spark, staging):
            y = ydir.rsplit("=", 1)[1]
            for mdir in fs.list_dirs(spark, ydir):
                m = mdir.rsplit("=", 1)[1]
                target = period_path(root, int(y), int(m))
                for f in fs.list_files(spark, mdir, recursive=False):
                    name = f.rsplit("/", 1)[1]
                    moves.append((f, f"{target}/{uuid.uuid4().hex[:8]}-{name}"))
                written.append(target)
        fs.move_all(spark, moves)
    finally:
        fs.remove_own(spark, staging)
    return sorted(set(written))


def land_files(df: DataFrame, landing_root: str, columns: list[str], path_col: str = "file_path", staging_root: str | None = None) -> dict[str, str]:
    """Write every landing object of ``df`` as its own CSV object, unpublished.

    Each distinct ``path_col`` value (``landing/YYYY/MM/<name>``) becomes one CSV
    file under ``{staging_root}/<path>/``. Returns {landing path: staged file};
    ``publish`` then moves a staged object into ``landing_root`` so that it becomes
    visible to readers at once, as an upload would.
    """
    spark = df.sparkSession
    session.prepare(spark)
    staging = (staging_root or f"{landing_root.rstrip('/')}_staging-{uuid.uuid4().hex[:12]}").rstrip("/")
    (
        df.select(*[F.col(c) for c in columns], F.col(path_col).alias("_object"))
        .repartition("_object")
        .write.options(**CSV_OPTIONS)
        .option("maxRecordsPerFile", 0)  # whatever the session says: an object is one file
        .partitionBy("_object")
        .csv(staging)
    )
    staged = {}
    for d in fs.list_dirs(spark, staging):
        files = fs.list_files(spark, d, recursive=False)
        if not files:
            continue
        obj = d.rsplit("/", 1)[1].split("=", 1)[1]
        obj = spark.sparkContext._jvm.java.net.URLDecoder.decode(obj, "UTF-8")
        if len(files) > 1:
            raise RuntimeError(f"{obj} was written as {len(files)} files")
        staged[obj] = files[0]
    return staged


def publish(spark: SparkSession, staged_file: str, landing_root: str, landing_path: str, landed_at_millis: int | None = None) -> str:
    """Move one staged object into the landing zone, as ``{root}/<path below landing/>/part.csv``."""
    below = landing_path.split("landing/", 1)[1]
    target = f"{landing_root.rstrip('/')}/{below}/part-00000.csv"
    fs.move(spark, staged_file, target)
    if landed_at_millis is not None:
        fs.set_modification_time(spark, target, landed_at_millis)
    return target


def read_landed(spark: SparkSession, landing_root: str, schema: T.StructType = RAW_SCHEMA) -> DataFrame:
    """Read every landed CSV under the root, adding ``period`` = ``YYYY/MM`` of its folder."""
    df = read_by_header(spark, fs.list_files(spark, landing_root), schema)
    pattern = r"/([0-9]{4})/([0-9]{2})/[^/]+$"
    period = F.concat_ws("/", *[F.regexp_extract("source_file", pattern, i) for i in (1, 2)])
    return df.select(*schema.fieldNames(), period.alias("period"))


def clean_header(line: str | None, delimiter: str = ",") -> list[str]:
    """Header names of a CSV first line: unquoted, a leading byte-order mark and a trailing CR dropped."""
    line = (line or "").removeprefix("\ufeff").removesuffix("\r")
    return next(text_csv.reader([line], delimiter=delimiter), []) if line else []


def missing_columns(header: list[str], required: list[str] = RAW_COLUMNS) -> list[str]:
    """Required names absent from a header, in required order; exact, case-sensitive match."""
    present = set(header)
    return [c for c in required if c not in present]


def check_required(header: list[str], required: list[str] = RAW_COLUMNS, where: str = "") -> None:
    """Raise ``ValueError`` listing the missing required names, in order."""
    missing = missing_columns(header, required)
    if missing:
        suffix = f" in {where}" if where else ""
        raise ValueError(f"Missing required columns: {missing}{suffix}")


def field_text(field: str) -> Column:
    """The text of a CSV field without outer blanks; NULL where nothing is left."""
    return F.nullif(F.trim(field), F.lit(""))


def read_by_header(spark: SparkSession, paths: list[str], schema: T.StructType = RAW_SCHEMA, delimiter: str = ",") -> DataFrame:
    """Read header CSV files, binding every field to a column by its header name.

    The header of each file is read once; files sharing a header are read together, and all
    groups are combined by name. A file missing a name of ``schema`` fails the read with the
    missing names in their order. Other columns of the files are left out.

    Every line gives a row. ``corrupt_line`` holds the text of a line with too few or too many
    fields, or with a field that does not convert (which is NULL), and is NULL for all other
    lines; ``source_file`` is the file.
    """
    session.prepare(spark)
    names = schema.fieldNames()
    groups: dict[tuple, list[str]] = {}
    for p, line in zip(paths, fs.first_lines(spark, paths)):
        header = clean_header(line, delimiter)
        check_required(header, names, where=p)
        groups.setdefault(tuple(header), []).append(p)
    if not groups:
        raise ValueError("no landing files to read")
    frames = []
    for header, files in groups.items():
        fields = [f"field_{i}" for i in range(len(header))]  # the header's own names may repeat
        rows = (
            spark.read.schema(", ".join(f"{f} string" for f in [*fields, "malformed"]))
            .options(**CSV_OPTIONS, sep=delimiter, columnNameOfCorruptRecord="malformed", columnPruning="false")
            .csv(files)
        )
        # Separate projections, so that each field is trimmed and typed once.
        text = rows.select(
            "*", F.col("_metadata.file_path").alias("source_file"),
            *[field_text(fields[header.index(c)]).alias(f"text_{c}") for c in names],
        )
        typed = text.select("*", *[px.parse_as(f"text_{f.name}", f.dataType).alias(f.name) for f in schema.fields])
        unread = [F.col(f"text_{c}").isNotNull() & F.col(c).isNull() for c in names]
        line = F.when(reduce(or_, unread), F.array_join(F.array(*fields), delimiter, ""))
        frames.append(typed.select(*names, F.coalesce("malformed", line).alias(CORRUPT_COLUMN), "source_file"))
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f)
    return out


def read_period(spark: SparkSession, landing_root: str, year: int, month: int) -> DataFrame:
    """Read one landing period folder, bound by header name, with ``source_file`` kept.

    A missing folder raises Spark's ``PATH_NOT_FOUND`` error.
    """
    folder = period_path(landing_root, year, month)
    if not fs.exists(spark, folder):
        # Let Spark raise its standard path error.
        spark.read.schema(RAW_SCHEMA).csv(folder)
    return read_by_header(spark, fs.list_files(spark, folder))


def create_csv_view(
    spark: SparkSession, view: str, root: str, schema: T.StructType = RAW_SCHEMA, delimiter: str = ","
) -> None:
    """Define a SQL view over every CSV file under ``root``, typed by ``schema``.

    The view reads files in place, bound by header name. It covers the files there are when
    it is defined: define it again after new files land. The delimiter is stated, not sniffed.
    """
    files = f"{view}_files"
    read_by_header(spark, fs.list_files(spark, root), schema, delimiter).createOrReplaceTempView(files)
    columns = ", ".join(f"`{c}`" for c in schema.fieldNames())
    spark.sql(f"CREATE OR REPLACE TEMPORARY VIEW `{view}` AS SELECT {columns} FROM `{files}`")

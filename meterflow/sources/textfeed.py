"""The raw CSV text feed: one row per physical line, parsed by each file's own header.

Headers are one row per file, so they are split and stored first, then joined back to the
data lines on ``file_path``. Their stored size is known when the join is planned: Spark
broadcasts them when they are small, so the lines stay where they are, and merges otherwise. Field binding, typing and corruption checks
are column expressions, so the parse runs as one code-generated stage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from meterflow import session
from meterflow.functions import parsing as px
from meterflow.schemas import RAW_COLUMNS, RAW_TYPES


def headers(lines: DataFrame) -> DataFrame:
    """One row per file: its header names, field count and the position of each raw name."""
    names = F.split(px.clean_header_line(F.col("line")), ",", -1)
    h = lines.where(F.col("line_no") == 1).select("file_path", names.alias("header"))
    return h.select(
        "file_path",
        "header",
        F.size("header").alias("header_fields"),
        *[F.array_position("header", c).cast("int").alias(f"pos_{c}") for c in RAW_COLUMNS],
    )


def required_columns(lines: DataFrame) -> DataFrame:
    """One row per file and required raw name: whether the header has it, and where.

    ``position`` is 1-based and NULL when absent. A file whose positions differ from
    the standard order would bind wrongly if read by position.
    """
    h = headers(lines)
    per_name = F.explode(
        F.array(
            *[
                F.struct(F.lit(c).alias("column_name"), F.lit(i).alias("ordinal"), F.col(f"pos_{c}").alias("pos"))
                for i, c in enumerate(RAW_COLUMNS)
            ]
        )
    )
    return h.select("file_path", per_name.alias("r")).select(
        "file_path",
        F.col("r.column_name").alias("column_name"),
        (F.col("r.pos") > 0).alias("present"),
        F.when(F.col("r.pos") > 0, F.col("r.pos")).alias("position"),
    )


def rejected_files(lines: DataFrame) -> DataFrame:
    """Files whose header lacks a required name, with the missing names in standard order."""
    h = headers(lines)
    missing = F.filter(
        F.array(*[F.when(F.col(f"pos_{c}") == 0, F.lit(c)) for c in RAW_COLUMNS]),
        lambda x: x.isNotNull(),
    )
    return h.select("file_path", missing.alias("missing_columns")).where(F.size("missing_columns") > 0)


def _stored(names: DataFrame) -> DataFrame:
    spark = names.sparkSession
    path = session.run_dir(spark, "headers")
    names.write.parquet(path)
    return spark.read.schema(names.schema).parquet(path)


def _field_text(lines: DataFrame, store_headers: bool = True) -> DataFrame:
    """Per data line of a complete-header file: each raw column's field text (trimmed,
    empty as NULL) and the line's field count next to its header's.

    Each step is its own projection over named columns, so the split line and every
    field are computed once per row (the optimizer keeps projections apart when a
    costly value is used several times), which keeps generated code small.
    """
    complete = headers(lines).drop("header").where(F.least(*[F.col(f"pos_{c}") for c in RAW_COLUMNS]) > 0)
    complete = _stored(complete) if store_headers else complete
    body = lines.where(F.col("line_no") > 1).select(
        "file_path", "line_no", "line", px.clean_data_line(F.col("line")).alias("clean")
    )
    body = body.where(F.col("clean") != "")
    joined = body.join(complete, "file_path").select(
        "file_path",
        F.col("line_no").cast("int").alias("line_no"),
        "line",
        "header_fields",
        F.split(F.col("clean"), ",", -1).alias("fields"),
        *[f"pos_{c}" for c in RAW_COLUMNS],
    )
    return joined.select(
        "file_path",
        "line_no",
        "line",
        (F.size("fields") != F.col("header_fields")).alias("field_mismatch"),
        *[
            F.nullif(F.trim(F.try_element_at(F.col("fields"), F.col(f"pos_{c}"))), F.lit("")).alias(c)
            for c in RAW_COLUMNS
        ],
    )


def raw_fields(lines: DataFrame) -> DataFrame:
    """Data lines of complete-header files with each raw column's field text
    (trimmed, empty as NULL), before typing; blank lines skipped."""
    return _field_text(lines).select("file_path", "line_no", *RAW_COLUMNS)


def parse_lines(lines: DataFrame, store_headers: bool = True) -> DataFrame:
    """Typed raw trip rows from the text feed, with ``is_corrupt`` and the original line.

    Files lacking a required header name give no rows; blank lines are skipped.
    A line is corrupt when its field count differs from its header's, or when a
    non-empty field bound to a raw column fails its type.

    Without ``store_headers`` the headers are found anew each time the result is read, as a view
    over files that are still landing needs it.
    """
    text = _field_text(lines, store_headers)
    typed = text.select(
        "file_path",
        "line_no",
        "line",
        "field_mismatch",
        *RAW_COLUMNS,
        *[px.parse_as(c, RAW_TYPES[c]).alias(f"_v_{c}") for c in RAW_COLUMNS],
    )
    flagged = typed.select(
        "file_path",
        "line_no",
        "line",
        "field_mismatch",
        *[F.col(f"_v_{c}") for c in RAW_COLUMNS],
        F.greatest(*[F.col(c).isNotNull() & F.col(f"_v_{c}").isNull() for c in RAW_COLUMNS]).alias("bad_value"),
    )
    return flagged.select(
        "file_path",
        "line_no",
        *[F.col(f"_v_{c}").alias(c) for c in RAW_COLUMNS],
        (F.col("field_mismatch") | F.col("bad_value")).alias("is_corrupt"),
        F.when(F.col("field_mismatch"), F.lit("fields")).when(F.col("bad_value"), F.lit("value")).alias("corrupt_reason"),
        "line",
    )

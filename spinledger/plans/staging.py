"""Parsing, validation and retention of staged CSV files."""

from datetime import datetime, timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    concat,
    count,
    count_if,
    expr,
    isnull,
    lit,
    octet_length,
    posexplode_outer,
    size,
    split,
    when,
)

from spinledger.functions import csv_text
from spinledger.functions.basics import concat_matching_names
from spinledger.functions.instants import shift_timestamp
from spinledger.functions.labels import landing_folder, landing_path
from spinledger.operators.joins import skew_join
from spinledger.operators.shaping import with_materialized_columns
from spinledger.schemas import HISTORY_COLUMNS, HISTORY_RECORD, REQUIRED_COLUMNS

FILE_COLUMNS = ("file_id", "user_id", "file_name")
RECORD_KEY = ("file_id", "record_no")

# Retention period for landed files.
RETENTION = timedelta(days=14)


def is_csv() -> Column:
    """Check whether a staged file has the ``.csv`` extension that marks it for loading."""
    return col("file_name").endswith(".csv")


def is_landable() -> Column:
    """Check whether a staged file is a CSV whose name maps to a dated landing folder."""
    return is_csv() & landing_folder("file_name").isNotNull()


def with_landing_folders(files: DataFrame) -> DataFrame:
    """Return landable files with ``year``, ``month`` and ``day`` parsed from the file name."""
    date_parts = split(landing_folder("file_name"), "/")
    partition_cols = {
        name: date_parts[index] for index, name in enumerate(("year", "month", "day"))
    }
    return files.filter(is_landable()).withColumns(partition_cols)


def landing_report(files: DataFrame, landed_files: DataFrame) -> DataFrame:
    """Report each CSV file's landing path, size and the listener's file count at that path."""
    join_keys = ["user_id", "landing_path"]
    file_metadata = landed_files.select(
        "file_id",
        "user_id",
        landing_path("file_name").alias("landing_path"),
        octet_length("content").cast("long").alias("landed_bytes"),
    )
    path_counts = file_metadata.groupBy(*join_keys).agg(
        count("*").alias("same_path_files")
    )
    undated_files = files.filter(is_csv() & ~is_landable()).select("file_id", "user_id")
    return (
        skew_join(file_metadata, path_counts, join_keys)
        .select(*file_metadata.columns, "same_path_files")
        .unionByName(undated_files, allowMissingColumns=True)
    )


def _with_header(files: DataFrame) -> DataFrame:
    with_header_line = with_materialized_columns(
        files, header_line=csv_text.extract_first_record("content")
    )
    return with_materialized_columns(
        with_header_line, header=csv_text.fields(col("header_line"))
    )


def _parse_records(
    files: DataFrame, content: Column, *passthrough_cols: str
) -> DataFrame:
    """Return one row per record with its ``fields``, plus one per file with ``record_no`` 0."""
    records = files.select(
        *passthrough_cols, posexplode_outer(csv_text.split_records(content))
    ).select(
        *passthrough_cols,
        coalesce("pos", lit(0)).alias("record_no"),
        col("col").alias("record"),
    )
    # Splitting a file into records is cheap, but parsing and casting them is not. Repartition
    # first so that one large export is not processed by a single task.
    repartitioned = records.repartition(*RECORD_KEY)
    return with_materialized_columns(
        repartitioned, fields=csv_text.fields(col("record"))
    )


def validate_records(files: DataFrame) -> DataFrame:
    """Parse files by column position and validate their records against the declared schema.

    Each record has its typed values and an ``is_unsound`` flag, set if it is invalid. Each file also
    has a row with ``record_no`` 0, whose ``refusal`` holds any file name or header rejection reason.
    The result is the input to ``file_validation_results`` and ``loadable_plays``.
    """
    expected_header = array(*map(lit, HISTORY_COLUMNS))
    rejection_reason = (
        when(~is_csv(), "ignored")
        .when(~is_landable(), "undated")
        .when(~col("header").eqNullSafe(expected_header), "bad_header")
    )
    records = _parse_records(
        _with_header(files).withColumn("refusal", rejection_reason),
        when(col("refusal").isNull(), col("content")),
        *FILE_COLUMNS,
        "refusal",
    )

    raw_exprs = {
        name: f"get(fields, {index})" for index, name in enumerate(HISTORY_COLUMNS)
    }
    typed_cols = {
        f.name: csv_text.cast_field(raw_exprs[f.name], f.dataType)
        for f in HISTORY_RECORD
    }
    error_conditions = [
        f"array_size(fields) IS DISTINCT FROM {len(HISTORY_COLUMNS)}"
    ] + [
        (
            f"{name} IS NULL"
            if name in REQUIRED_COLUMNS
            else f"({name} IS NULL AND {raw_expr} != '')"
        )
        for name, raw_expr in raw_exprs.items()
    ]
    is_invalid = expr(f"record_no > 0 AND ({' OR '.join(error_conditions)})")
    return (
        records.withColumns(typed_cols)
        .withColumn("is_unsound", is_invalid)
        .drop("record", "fields")
    )


def file_validation_results(records: DataFrame) -> DataFrame:
    """Summarize ``validate_records`` output per file as ``ok`` or the first rejection reason."""
    file_stats = records.groupBy(*FILE_COLUMNS, "refusal").agg(
        F.max("record_no").cast("long").alias("records"),
        count_if("is_unsound").alias("unsound_records"),
    )
    records_status = when(col("unsound_records") > 0, "bad_records").otherwise("ok")
    was_parsed = col("refusal").isNull()
    return file_stats.select(
        *FILE_COLUMNS,
        coalesce("refusal", records_status).alias("verdict"),
        *[
            when(was_parsed, col(name)).alias(name)
            for name in ("records", "unsound_records")
        ],
    )


def loadable_plays(records: DataFrame) -> DataFrame:
    """Return plays from ``validate_records`` output, excluding files with any invalid record."""
    invalid_files = records.filter("is_unsound").select("file_id").distinct()
    plays = records.filter(col("record_no") > 0).select(
        *RECORD_KEY, "user_id", *HISTORY_COLUMNS
    )
    return skew_join(plays, invalid_files, ["file_id"], how="left_anti")


def salvage_records(files: DataFrame) -> DataFrame:
    """Parse all CSV files permissively, mapping fields to history columns by header name.

    Values that cannot be cast become null. ``reason`` is null for records that can be loaded.
    """
    col_indices = [
        expr(f"int(array_position(header, '{name}')) - 1") for name in HISTORY_COLUMNS
    ]
    files_with_header = _with_header(files.filter(is_csv())).withColumns(
        {"places": array(*col_indices), "width": size("header")}
    )
    records = _parse_records(
        files_with_header, col("content"), "file_id", "user_id", "places", "width"
    )

    typed_cols = {
        field.name: csv_text.cast_field(f"get(fields, places[{index}])", field.dataType)
        for index, field in enumerate(HISTORY_RECORD)
    }
    missing_cols = concat_matching_names(
        {name: isnull(name) for name in REQUIRED_COLUMNS}
    )
    rejection_reason = (
        when(col("fields").isNull(), "unclosed_quote")
        .when(size("fields") != col("width"), "field_count")
        .when(missing_cols != "", concat(lit("missing:"), missing_cols))
    )
    return (
        records.filter(col("record_no") > 0)
        .withColumns(typed_cols)
        .withColumn("reason", rejection_reason)
        .withColumn("record", when(col("reason").isNotNull(), col("record")))
        .select(*RECORD_KEY, "user_id", *HISTORY_COLUMNS, "reason", "record")
    )


def file_ages(
    files: DataFrame, as_of: datetime, retention: timedelta = RETENTION
) -> DataFrame:
    """Return landable files with their ``folder``, size in ``bytes`` and ``is_expired`` flag."""
    return files.filter(is_landable()).select(
        "file_id",
        "user_id",
        "written_at",
        landing_folder("file_name").alias("folder"),
        landing_path("file_name").alias("landing_path"),
        octet_length("content").cast("long").alias("bytes"),
        (shift_timestamp("written_at", retention) <= lit(as_of)).alias("is_expired"),
    )


def retention_by_folder(file_metadata: DataFrame) -> DataFrame:
    """Aggregate ``file_ages`` output into retained and expired file and byte counts per folder."""
    agg_exprs = []
    for status, condition in (
        ("kept", ~col("is_expired")),
        ("expired", col("is_expired")),
    ):
        agg_exprs.append(count_if(condition).alias(f"{status}_files"))
        agg_exprs.append(
            F.sum(when(condition, col("bytes")).otherwise(0)).alias(f"{status}_bytes")
        )
    return file_metadata.groupBy("folder").agg(*agg_exprs)

"""CSV ingestion: fail-fast reads of files with headers, and line-level validation of raw files."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from parcelcast.functions import csv_fields
from parcelcast.functions.sql_text import literal, quoted
from parcelcast.operators.columns import cast_columns
from parcelcast.operators.joins import Lookup
from parcelcast.workspace import materialize_to_parquet

# Line validation statuses. Any other status is an error code: bad_field_count, bad_date,
# bad_<column> for non-date types, or missing_<column>.
OK = "ok"
SKIPPED = "skipped"


def with_file_order(scan_df: DataFrame, position: str) -> DataFrame:
    """Add a zero-based row index to a file scan, ordered by file path and then position in the file.

    Rows are read in order within each file split, so they are indexed there and materialized once. A lookup
    table of per-split offsets then converts these to global indices without shuffling the rows.
    """
    split_keys = ["_file", "_split_start"]
    indexed_df = materialize_to_parquet(
        scan_df.select(
            "*",
            F.col("_metadata.file_path").alias("_file"),
            F.col("_metadata.file_block_start").alias("_split_start"),
            F.monotonically_increasing_id().alias(position),
        )
    )
    split_stats = indexed_df.groupBy(*split_keys).agg(
        F.min(position).alias("first"), F.count("*").alias("count")
    )
    preceding_window = Window.orderBy(*split_keys).rowsBetween(
        Window.unboundedPreceding, -1
    )
    offset = F.coalesce(F.sum("count").over(preceding_window), F.lit(0)) - F.col(
        "first"
    )
    joined_df = Lookup(
        split_stats.select(*split_keys, offset.alias("_shift")), split_keys
    ).attach(indexed_df)
    return joined_df.withColumn(position, F.col(position) + F.col("_shift")).drop(
        *split_keys, "_shift"
    )


def scan_csv(
    spark: SparkSession,
    path: str,
    schema: StructType | None = None,
    *,
    rename: Mapping[str, str] | None = None,
    position: str | None = None,
) -> DataFrame:
    """Read a CSV file or directory of files with headers, failing on malformed lines.

    Columns are matched to ``schema`` by name after applying ``rename``; other column types are inferred from
    the full input. Empty fields, ``NA`` and ``NaN`` become null, and integers may be written as ``7.0``.
    If given, ``position`` is added as a row index in file order, unless a column of that name already exists.
    """
    df = spark.read.csv(
        str(path), header=True, escape='"', mode="FAILFAST", enforceSchema=False
    )
    headers = df.columns
    if position and position not in headers:
        df = with_file_order(df, position)
    df = df.replace(list(csv_fields.MISSING_MARKERS), None).withColumnsRenamed(
        dict(rename or {})
    )

    dtypes = {field.name: field.dataType.simpleString() for field in schema or ()}
    undeclared_cols = [
        name for name in df.columns[: len(headers)] if name not in dtypes
    ]
    if undeclared_cols:
        fields_df = df.unpivot(
            [], list(map(quoted, undeclared_cols)), "column_name", "field"
        )
        dtypes.update(
            _infer_types(fields_df, ["column_name"])
            .select("column_name", "inferred_type")
            .collect()
        )
    integer_cols = {
        name for name in df.columns[: len(headers)] if dtypes[name] in ("int", "bigint")
    }
    normalized_df = df.withColumns(
        {name: F.regexp_replace(quoted(name), r"\.0*$", "") for name in integer_cols}
    )
    return cast_columns(normalized_df, dtypes)


def read_lines(spark: SparkSession, path: str) -> DataFrame:
    """Read a file or directory into line_id, file_name and line_text columns. IDs increase in line order."""
    scan_df = spark.read.text(str(path)).withColumn(
        "file_name", F.col("_metadata.file_name")
    )
    return with_file_order(scan_df, "line_id").select(
        "line_id", "file_name", F.col("value").alias("line_text")
    )


def parse_lines(lines: DataFrame, schema: StructType) -> DataFrame:
    """Validate each line_text against ``schema``, adding a ``status`` and, for ``ok`` lines, the typed fields.

    Empty lines and headers are ``skipped``. Invalid lines report the first error, checked in this order: wrong
    field count or malformed quoting, then a type mismatch, then a null in a non-nullable field.
    """
    unsupported_types = {field.dataType.simpleString() for field in schema} - {
        "string",
        *csv_fields.TYPE_CHECKS,
    }
    if unsupported_types:
        raise ValueError(
            f"CSV fields cannot be checked as {', '.join(sorted(unsupported_types))}"
        )

    line = F.col("line_text")
    use_fast_path = F.col("_plain")
    is_skipped = _is_skipped(schema.names[0])
    status = (
        F.when(use_fast_path, OK)
        .when(is_skipped, SKIPPED)
        .otherwise(_validate_fields(F.col("_fields"), schema))
    )
    fields_sql = ", ".join(f"_fields[{i}]" for i in range(len(schema)))
    fallback_record = F.expr(f"struct({fields_sql})").cast(schema.toNullable())
    record = F.when(use_fast_path, F.from_csv(line, schema.toDDL())).when(
        F.col("status") == OK, fallback_record
    )
    return (
        lines.withColumn(
            "_plain", ~is_skipped & csv_fields.passes_fast_validation(line, schema)
        )
        .withColumn("_fields", F.when(~use_fast_path, csv_fields.split_fields(line)))
        .withColumn("status", status)
        .withColumn("_record", record)
        .select(*lines.columns, "status", "_record.*")
    )


def is_rejected() -> Column:
    """Return a predicate matching parsed lines that should be quarantined."""
    return ~F.col("status").isin(OK, SKIPPED)


def rejected_lines(parsed_df: DataFrame) -> DataFrame:
    """Return the lines to quarantine, with their file name, line ID and status as the rejection reason."""
    return parsed_df.filter(is_rejected()).select(
        "file_name", "line_id", "status", "line_text"
    )


def infer_line_types(lines: DataFrame, cols: Sequence[str]) -> DataFrame:
    """Compute inferred_type, n_values and n_missing per file_name and column_name, scanning each file in full.

    Headers, empty lines and lines that do not split into one field per column are ignored.
    """
    split_df = lines.filter(~_is_skipped(cols[0])).withColumn(
        "_fields", csv_fields.split_fields(F.col("line_text"))
    )
    valid_fields = F.when(F.array_size("_fields") == len(cols), F.col("_fields"))
    fields_df = split_df.select(
        "file_name", F.posexplode(valid_fields).alias("place", "field")
    )
    return _infer_types(fields_df, ["file_name", "place"]).select(
        "file_name",
        F.get(_string_array(cols), "place").alias("column_name"),
        "inferred_type",
        "n_values",
        "n_missing",
    )


def _validate_fields(fields: Column, schema: StructType) -> Column:
    dtypes = [field.dataType.simpleString() for field in schema]
    error_codes = [
        "bad_date" if dtype == "date" else f"bad_{name}"
        for name, dtype in zip(schema.names, dtypes)
    ]
    first_invalid_pos = F.array_position(
        F.zip_with(fields, _string_array(dtypes), csv_fields.fits_type), False
    )
    return F.coalesce(
        F.when(~F.array_size(fields).eqNullSafe(len(schema)), "bad_field_count"),
        F.get(_string_array(error_codes), first_invalid_pos.cast("int") - 1),
        *[
            F.when(fields[i].isNull(), f"missing_{field.name}")
            for i, field in enumerate(schema)
            if not field.nullable
        ],
        F.lit(OK),
    )


def _infer_types(fields_df: DataFrame, group_cols: Sequence[str]) -> DataFrame:
    """Infer a data type per group. Integer columns with nulls and all-null columns are inferred as double."""
    field, field_type = F.col("field"), F.col("kind")
    narrowest_type = (
        F.when(field.isNull(), None)
        .when(csv_fields.is_integer(field), "bigint")
        .when(csv_fields.is_decimal(field), "double")
        .when(csv_fields.is_boolean(field), "boolean")
    )
    n_fields, n_values = F.count("*"), F.count(field)
    inferred_type = (
        F.when(F.count_if(field_type == "bigint") == n_fields, "bigint")
        .when(F.count_if(field_type.isin("bigint", "double")) == n_values, "double")
        .when(F.count_if(field_type == "boolean") == n_values, "boolean")
        .otherwise("string")
    )
    return (
        fields_df.withColumn("kind", narrowest_type)
        .groupBy(*group_cols)
        .agg(
            inferred_type.alias("inferred_type"),
            n_values.alias("n_values"),
            (n_fields - n_values).alias("n_missing"),
        )
    )


def _is_skipped(first_header: str) -> Column:
    return (F.col("line_text") == "") | F.col("line_text").startswith(
        f"{first_header},"
    )


def _string_array(values: Sequence[str]) -> Column:
    return F.expr(f"array({', '.join(map(literal, values))})")

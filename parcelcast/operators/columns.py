"""Helpers for selecting, validating, casting and assembling columns."""

from collections.abc import Collection, Iterable, Mapping, Sequence

from pyspark.ml.feature import VectorAssembler
from pyspark.sql import DataFrame
from pyspark.sql.types import DataType, DoubleType, LongType, StructType

from parcelcast.functions.sql_text import quoted


class SchemaError(ValueError):
    """Raised when an input column is missing or has an unsupported type."""


def columns_of_type(schema: StructType, *types: type[DataType]) -> list[str]:
    """Return the names of the columns that match any of ``types``, in schema order."""
    return [field.name for field in schema if isinstance(field.dataType, types)]


def require_columns(df: DataFrame, columns: Iterable[str], source: str) -> None:
    """Raise a :class:`SchemaError` listing any ``columns`` that are missing from ``df``."""
    present = set(df.columns)
    missing = [name for name in columns if name not in present]
    if missing:
        raise SchemaError(f"{source} lacks the columns: {', '.join(missing)}")


def project(df: DataFrame, *columns: str) -> DataFrame:
    """Select columns by their exact names. Query planning is much faster than with ``select`` on wide tables."""
    return df.selectExpr(*map(quoted, columns))


def cast_columns(df: DataFrame, types: Mapping[str, str]) -> DataFrame:
    """Cast the given columns, preserving column names and order."""
    return df.selectExpr(
        *[
            (
                f"CAST({quoted(name)} AS {types[name]}) AS {quoted(name)}"
                if name in types
                else quoted(name)
            )
            for name in df.columns
        ]
    )


def downcast_numeric(
    df: DataFrame, exclude: Collection[str] = (), integers_as: str = "int"
) -> DataFrame:
    """Downcast doubles to 32-bit floats and bigints to ``integers_as``, skipping the columns in ``exclude``.

    Floats silently lose precision; under ANSI mode an integer overflow fails the job.
    """
    target_types = {
        **dict.fromkeys(columns_of_type(df.schema, DoubleType), "float"),
        **dict.fromkeys(columns_of_type(df.schema, LongType), integers_as),
    }
    return cast_columns(
        df, {name: dtype for name, dtype in target_types.items() if name not in exclude}
    )


def assemble_vector(
    df: DataFrame, features: Sequence[str], output_col: str = "features"
) -> DataFrame:
    """Replace non-null numeric columns with a single ML vector column that holds them in the given order."""
    return (
        VectorAssembler(inputCols=list(features), outputCol=output_col)
        .transform(df)
        .drop(*features)
    )

"""Union, explode, pivot and unpivot operators."""

from collections.abc import Mapping, Sequence
from functools import partial, reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import BooleanType, DataType, DoubleType, FloatType, IntegralType

from parcelcast.functions.sql_text import literal, quoted
from parcelcast.operators.joins import Lookup
from parcelcast.operators.ordered import row_position

# Each unpivoted value is stored in the column that represents its type losslessly; the others are null.
CELL_SLOTS = {"number": "double", "whole": "bigint", "text": "string"}

# Maximum number of axes to inline as literals in the query plan; above this, a join is used.
_MOST_AXES_IN_PLAN = 1_000


def union_batches(dfs: Mapping[int | str, DataFrame], source_column: str) -> DataFrame:
    """Union DataFrames by name, keeping duplicates and recording each row's source in a leading ``source_column``."""
    tagged_dfs = [
        df.select(F.lit(source).alias(source_column), "*") for source, df in dfs.items()
    ]
    return reduce(partial(DataFrame.unionByName, allowMissingColumns=True), tagged_dfs)


def repeat_for(df: DataFrame, name: str, values: Sequence[object]) -> DataFrame:
    """Repeat every row once per item in a small list of literal ``values``."""
    return df.withColumn(name, F.explode(F.lit(list(values))))


def unpivot_cells(
    df: DataFrame, columns: Sequence[str], id_columns: Sequence[str] = ()
) -> DataFrame:
    """Unpivot to one row per cell, with ``id_columns``, column_name and the value in one of ``CELL_SLOTS``.

    This lets a single aggregation profile columns of mixed types without casting numbers to strings.
    """
    schema = df.schema
    stack_args = []
    for name in columns:
        target = _slot_for_type(schema[name].dataType)
        values = [
            f"CAST({quoted(name) if slot == target else 'NULL'} AS {dtype})"
            for slot, dtype in CELL_SLOTS.items()
        ]
        stack_args += [literal(name), *values]
    stack_sql = f"stack({len(columns)}, {', '.join(stack_args)}) AS (column_name, {', '.join(CELL_SLOTS)})"
    return df.selectExpr(*map(quoted, id_columns), stack_sql)


def _slot_for_type(data_type: DataType) -> str:
    if isinstance(data_type, (DoubleType, FloatType)):
        return "number"
    return "whole" if isinstance(data_type, (IntegralType, BooleanType)) else "text"


def aggregate_columns(
    df: DataFrame,
    columns: Sequence[str],
    aggregates: Mapping[str, str],
    by: Sequence[str] = (),
) -> DataFrame:
    """Compute the named ``aggregates`` in a single pass, returning one row per group and column_name.

    Each aggregate is a SQL template with a ``{column}`` placeholder.
    """
    structs = []
    for name in columns:
        fields = [
            f"{sql.format(column=quoted(name))} AS {quoted(alias)}"
            for alias, sql in aggregates.items()
        ]
        structs.append(f"struct({literal(name)} AS column_name, {', '.join(fields)})")
    aggregated = df.groupBy(*by).agg(
        F.expr(f"array({', '.join(structs)})").alias("_records")
    )
    return aggregated.select(*by, F.inline("_records"))


def period_means(
    period: Column, value: Column, names: Mapping[str, str]
) -> list[Column]:
    """Build conditional aggregates for the mean ``value`` of each period, aliased according to ``names``.

    Unlike ``pivot``, these need one shuffle rather than two and can be combined with other aggregates.
    """
    return [
        F.avg(F.when(period == label, value)).alias(name)
        for label, name in names.items()
    ]


def replicate_column(df: DataFrame, column: str, names: Sequence[str]) -> DataFrame:
    """Replace a column with one copy of it under each of ``names``."""
    return df.withColumns(dict.fromkeys(names, F.col(column))).drop(column)


def explode_axes(df: DataFrame, array_column: str, axes: DataFrame) -> DataFrame:
    """Explode an array column into one row per axis, with the columns of ``axes`` and the element as ``value``.

    The ``dim`` column of ``axes`` is a 1-based array index. A null or short array yields null values.
    """
    axes = axes.filter(F.col("dim") >= 1)
    rows = axes.take(_MOST_AXES_IN_PLAN + 1)
    if len(rows) <= _MOST_AXES_IN_PLAN:
        arrays = [
            F.lit([row[name] for row in rows]).cast(f"array<{dtype}>").alias(name)
            for name, dtype in axes.dtypes
        ]
        exploded = df.select("*", F.inline(F.arrays_zip(*arrays)))
    else:
        indexed = df.withColumn(
            "_axis",
            F.explode(F.sequence(F.lit(0).cast("long"), F.lit(axes.count() - 1))),
        )
        exploded = (
            Lookup(row_position(axes, "dim", name="_axis"), ["_axis"])
            .attach(indexed)
            .drop("_axis")
        )
    return exploded.withColumn(
        "value", F.try_element_at(array_column, F.col("dim").try_cast("int"))
    ).drop(array_column)

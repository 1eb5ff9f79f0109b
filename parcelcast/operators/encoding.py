"""Categorical encoders: ordinal encoding and smoothed target encoding.

Fitted encodings are stored as DataFrames, so columns can have any cardinality.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from functools import cached_property

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, FloatType, IntegralType

from parcelcast.functions.sql_text import quoted
from parcelcast.limits import broadcast_bytes
from parcelcast.operators.columns import columns_of_type
from parcelcast.operators.joins import Lookup, estimate_row_bytes
from parcelcast.operators.ordered import row_position
from parcelcast.sources.files import read_json, write_json
from parcelcast.sources.sinks import write_table
from parcelcast.workspace import checkpoint

DEFAULT_SMOOTHING = 20.0

# Sentinel held-out fold for encodings fitted on all training rows.
NO_FOLD = -1

# Above this many columns, a single Arrow UDF call is much faster than one join per column on wide rows.
_MAX_JOINS = 4


class OrdinalEncoder:
    """Encode each column's k distinct strings as 0 to k-1, in code point order. Unseen values map to k.

    Fill nulls before fitting and applying; null has no code of its own.
    """

    def __init__(self, codes: DataFrame) -> None:
        self._codes = Lookup(codes, ["column_name", "level"])
        self._sizes = dict(self._codes.table.groupBy("column_name").count().collect())

    @classmethod
    def fit(cls, df: DataFrame, columns: Sequence[str]) -> OrdinalEncoder:
        """Rank the distinct values of each column with a distributed sort."""
        levels_df = (
            _unpivot_levels(df, columns)
            .dropna()
            .distinct()
            .orderBy("column_name", "level")
        )
        ordered_df = checkpoint(
            levels_df.withColumn("_order", F.monotonically_increasing_id())
        )
        ranked_df = row_position(ordered_df, "_order", ["column_name"], "code")
        return cls(
            ranked_df.select(
                "column_name", "level", F.col("code").cast("int").alias("level_code")
            )
        )

    def apply(self, df: DataFrame, columns: Sequence[str]) -> DataFrame:
        """Replace the values of ``columns`` with their ordinal codes."""
        lookup_keys = {
            _lookup_column_name(name): (F.lit(name), level)
            for name, level in _levels_as_strings(df, columns).items()
        }
        code_exprs = {
            name: F.coalesce(_lookup_column_name(name), F.lit(self._sizes.get(name, 0)))
            for name in columns
        }
        return (
            self._codes.look_up(df, lookup_keys)
            .withColumns(code_exprs)
            .drop(*lookup_keys)
        )

    def save(self, path: str) -> None:
        """Write the code mappings of all columns as a single table."""
        write_table(self._codes.table, path)

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> OrdinalEncoder:
        """Load an encoder written by :meth:`save`."""
        return cls(spark.read.parquet(path))


class TargetEncoder:
    """Encode each level as its label mean, smoothed towards the global mean (Micci-Barreca, 2001).

    A level with n rows whose labels sum to s is encoded as ``(s + smoothing * prior) / (n + smoothing)``. Null
    is treated as a level, and unseen levels get the prior. With folds, an additional out-of-fold encoding is
    fitted for each fold, so that a training row's own label never leaks into its encoding.
    """

    def __init__(self, means_df: DataFrame, priors: Mapping[int, float]) -> None:
        self._means = Lookup(means_df, ["column_name", "level", "held_out"])
        self._priors = dict(priors)

    @classmethod
    def fit(
        cls,
        df: DataFrame,
        columns: Sequence[str],
        label: Column,
        *,
        fold: Column | None = None,
        n_folds: int = 0,
        smoothing: float = DEFAULT_SMOOTHING,
    ) -> TargetEncoder:
        """Fit on rows with a non-null label. ``fold`` ranges from 0 to ``n_folds - 1``."""
        labelled_df = df.withColumns(
            {"_label": label, "_fold": F.lit(0) if fold is None else fold}
        ).dropna(subset="_label")
        aggs_by_fold = {
            held_out: [
                F.expr(f"{agg_func}(_label) FILTER (WHERE _fold != {held_out})")
                for agg_func in ("sum", "count")
            ]
            for held_out in (NO_FOLD, *range(n_folds))
        }
        global_means = labelled_df.agg(
            *[F.try_divide(total, count) for total, count in aggs_by_fold.values()]
        ).first()
        priors = {
            held_out: mean or 0.0 for held_out, mean in zip(aggs_by_fold, global_means)
        }
        fold_encodings = [
            F.struct(
                F.lit(held_out).alias("held_out"),
                _smoothed_mean(*aggs_by_fold[held_out], F.lit(prior), smoothing).alias(
                    "level_mean"
                ),
            )
            for held_out, prior in priors.items()
        ]
        by_level = _unpivot_levels(labelled_df, columns, ["_label", "_fold"]).groupBy(
            "column_name", "level"
        )
        means_df = by_level.agg(F.array(*fold_encodings).alias("versions")).select(
            "column_name", "level", F.inline("versions")
        )
        return cls(means_df, priors)

    def apply(
        self,
        df: DataFrame,
        output_names: Mapping[str, str],
        held_out: Column | None = None,
    ) -> DataFrame:
        """Add each column's encoding under its name in ``output_names``, excluding fold ``held_out`` from the means."""
        held_out = F.lit(NO_FOLD) if held_out is None else held_out
        prior = F.map_from_arrays(
            F.lit(list(self._priors)), F.lit(list(self._priors.values()))
        )[held_out]
        udf_columns = (
            [name for name in output_names if name in self._short_lists]
            if len(output_names) > _MAX_JOINS
            else []
        )
        join_levels = _levels_as_strings(
            df, [name for name in output_names if name not in udf_columns]
        )
        lookup_keys = {
            _lookup_column_name(name): (F.lit(name), level, held_out)
            for name, level in join_levels.items()
        }
        encodings = {name: F.col(_lookup_column_name(name)) for name in join_levels}
        df = self._means.look_up(df, lookup_keys)
        if udf_columns:
            df = df.withColumn(
                "_means", self._from_short_lists(df, udf_columns, held_out)
            )
            encodings |= {
                name: F.expr(f"_means[{i}]") for i, name in enumerate(udf_columns)
            }
        return df.withColumns(
            {
                output_names[name]: F.coalesce(encodings[name], prior)
                for name in output_names
            }
        ).drop("_means", *lookup_keys)

    def save(self, path: str) -> None:
        """Write the state needed for scoring: the encodings fitted on all training rows, and the prior."""
        means_df = self._means.table
        write_table(
            means_df.where(F.col("held_out") == NO_FOLD).drop("held_out"),
            f"{path}/levels",
        )
        write_json(
            means_df.sparkSession,
            f"{path}/prior.json",
            {"prior": self._priors[NO_FOLD]},
        )

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> TargetEncoder:
        """Load an encoder written by :meth:`save`."""
        means_df = spark.read.parquet(f"{path}/levels").withColumn(
            "held_out", F.lit(NO_FOLD)
        )
        return cls(means_df, {NO_FOLD: read_json(spark, f"{path}/prior.json")["prior"]})

    @cached_property
    def _short_lists(self) -> dict[str, tuple[pa.Array, np.ndarray]]:
        """The levels and level-by-fold matrix of means for each column whose encoding is small enough to broadcast."""
        means_df = self._means.table
        column_sizes = (
            means_df.groupBy("column_name")
            .agg(F.sum(estimate_row_bytes(means_df.schema)))
            .collect()
        )
        broadcast_limit = broadcast_bytes(means_df)
        small_columns = [
            name
            for name, size in column_sizes
            if size * len(column_sizes) <= broadcast_limit
        ]
        entries = means_df.where(F.col("column_name").isin(small_columns)).toArrow()
        entries = entries.sort_by([("level", "ascending"), ("held_out", "ascending")])
        lookups, means_per_level = {}, len(self._priors)
        for name in small_columns:
            column_entries = entries.filter(pc.field("column_name") == name)
            levels = column_entries["level"].combine_chunks()[::means_per_level]
            lookups[name] = levels, column_entries["level_mean"].to_numpy().reshape(
                -1, means_per_level
            )
        return lookups

    def _from_short_lists(
        self, df: DataFrame, columns: Sequence[str], held_out: Column
    ) -> Column:
        """Return an array of the columns' encodings, using one vectorised lookup each. Unseen levels are null."""
        broadcast_lookups = df.sparkSession.sparkContext.broadcast(
            [self._short_lists[name] for name in columns]
        )

        @F.arrow_udf("array<double>")
        def look_up_level_means(
            fold_indices: pa.Array, *input_arrays: pa.Array
        ) -> pa.Array:
            encodings = np.empty((len(fold_indices), len(input_arrays)))
            for i, (levels, means) in enumerate(broadcast_lookups.value):
                level_indices = (
                    pc.index_in(input_arrays[i], levels.cast(input_arrays[i].type))
                    .fill_null(-1)
                    .to_numpy()
                )
                encodings[:, i] = np.where(
                    level_indices < 0,
                    np.nan,
                    means[level_indices, fold_indices.to_numpy()],
                )
            offsets = np.arange(len(fold_indices) + 1, dtype=np.int32) * len(
                input_arrays
            )
            return pa.ListArray.from_arrays(
                offsets, pa.array(encodings.ravel(), from_pandas=True)
            )

        # Pass numeric columns to the UDF as numbers; casting each value to string would cost more than the lookup.
        numeric_columns = columns_of_type(
            df.schema, DoubleType, FloatType, IntegralType
        )
        input_exprs = [
            (
                f"{quoted(name)} + 0"
                if name in numeric_columns
                else f"CAST({quoted(name)} AS string)"
            )
            for name in columns
        ]
        return look_up_level_means(held_out - NO_FOLD, *map(F.expr, input_exprs))


def target_encode_by_prior_days(
    df: DataFrame,
    output_names: Mapping[str, str],
    label_column: str,
    date_column: str,
    smoothing: float = DEFAULT_SMOOTHING,
) -> DataFrame:
    """Add smoothed target encodings whose level means and prior use only rows from strictly earlier days.

    Rows are pre-aggregated by level and day before the cumulative sums, so a window partition holds at most
    one row per day. The date column must not contain nulls.
    """
    label_aggs = F.sum(label_column).alias("_sum"), F.count(label_column).alias("_n")
    preceding_window = Window.orderBy(date_column).rowsBetween(
        Window.unboundedPreceding, -1
    )
    prior = F.coalesce(
        F.try_divide(
            F.sum("_sum").over(preceding_window), F.sum("_n").over(preceding_window)
        ),
        F.lit(0.0),
    )
    prior_lookup = Lookup(
        df.groupBy(date_column)
        .agg(*label_aggs)
        .select(date_column, prior.alias("_prior")),
        [date_column],
    )

    key_columns = ["column_name", "level", date_column]
    level_window = preceding_window.partitionBy("column_name", "level")
    daily_df = (
        _unpivot_levels(df, list(output_names), [label_column, date_column])
        .groupBy(*key_columns)
        .agg(*label_aggs)
    )
    total, count = (F.sum(name).over(level_window) for name in ("_sum", "_n"))
    history_df = prior_lookup.attach(daily_df).select(
        *key_columns,
        _smoothed_mean(total, count, F.col("_prior"), smoothing).alias("level_mean"),
    )

    lookup_keys = {
        _lookup_column_name(name): (F.lit(name), level, F.col(date_column))
        for name, level in _levels_as_strings(df, list(output_names)).items()
    }
    encodings = {
        output_name: F.col(_lookup_column_name(name))
        for name, output_name in output_names.items()
    }
    return (
        Lookup(history_df, key_columns)
        .look_up(df, lookup_keys)
        .withColumns(encodings)
        .drop(*lookup_keys)
    )


def _lookup_column_name(column: str) -> str:
    return f"_found_for_{column}"


def _smoothed_mean(
    total: Column, count: Column, prior: Column, smoothing: float
) -> Column:
    return F.coalesce(F.try_divide(total + smoothing * prior, count + smoothing), prior)


def _levels_as_strings(df: DataFrame, columns: Sequence[str]) -> dict[str, Column]:
    """Cast each column to string so that levels of all types share one table. Adding zero normalises -0.0 to 0.0."""
    float_columns = columns_of_type(df.schema, DoubleType, FloatType)
    return {
        name: F.expr(
            f"CAST({quoted(name)}{' + 0' if name in float_columns else ''} AS string)"
        )
        for name in columns
    }


def _unpivot_levels(
    df: DataFrame, columns: Sequence[str], id_columns: Sequence[str] = ()
) -> DataFrame:
    if not columns:
        return df.selectExpr(
            *map(quoted, id_columns), "'' AS column_name", "'' AS level"
        ).where("false")
    strings_df = df.select(
        *id_columns,
        *[level.alias(name) for name, level in _levels_as_strings(df, columns).items()],
    )
    return strings_df.unpivot(
        list(id_columns), list(map(quoted, columns)), "column_name", "level"
    )

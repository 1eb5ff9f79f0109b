"""Left joins that handle skewed join keys."""

import math
from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import AtomicType, BinaryType, StringType, StructType

from parcelcast.limits import broadcast_bytes, rows_per_task
from parcelcast.workspace import checkpoint

# Estimated broadcast size of one value, excluding any string or binary payload.
_BYTES_PER_VALUE = 24

# Hot keys are detected on a sample in which one task's worth of rows yields about _HOT_KEY_MIN_SAMPLES rows.
# Undetected hot keys still join correctly and fall back to Spark's adaptive skew join.
_HOT_KEY_MIN_SAMPLES = 100
_MAX_SALTED_KEYS = 1_000

# Target and maximum keys per 64-bit Bloom filter word. The broadcast limit can force the load above the target;
# above the maximum, the filter would pass most rows and is skipped.
_BLOOM_KEYS_PER_WORD = 6
_BLOOM_MAX_KEYS_PER_WORD = 32

_KEY = "_lookup_key"
_SALT = "_salt"


def enrich(
    fact_df: DataFrame,
    dimension_df: DataFrame,
    on: Sequence[str],
    *,
    matched: str | None = None,
    unique_keys: bool = False,
) -> DataFrame:
    """Left-join a large dimension table to a fact table. Null and unmatched keys get nulls.

    ``matched`` names a boolean column indicating whether the key exists in the dimension. Unless ``unique_keys``
    guarantees there are no duplicate keys, the fact rows are counted first. Their keys are used to pre-filter the
    dimension before the shuffle, as far as the broadcast limit allows, and hot keys are salted.
    """
    fact_types = dict(fact_df.dtypes)
    dimension_types = dict(dimension_df.dtypes)
    if mismatched_keys := [
        name for name in on if fact_types[name] != dimension_types[name]
    ]:
        raise TypeError(
            f"The two sides differ in the type of {', '.join(mismatched_keys)}"
        )
    if matched:
        dimension_df = dimension_df.select(F.lit(True).alias(matched), "*")

    if unique_keys:
        joined_df = fact_df.join(dimension_df, list(on), "left")
    else:
        n_facts, hot_keys = _measure_size_and_skew(fact_df, on)
        can_broadcast_keys = n_facts <= min(
            rows_per_task(fact_df), broadcast_bytes(fact_df) // _BYTES_PER_VALUE
        )
        filtered_df = (
            _filter_by_key_hashes(fact_df, dimension_df, on)
            if can_broadcast_keys
            else _filter_by_bloom(fact_df, n_facts, dimension_df, on)
        )
        joined_df = _salted_join(fact_df, filtered_df, on, hot_keys)
    return (
        joined_df.withColumn(matched, F.col(matched).isNotNull())
        if matched
        else joined_df
    )


def _filter_by_key_hashes(
    fact_df: DataFrame, dimension_df: DataFrame, on: Sequence[str]
) -> DataFrame:
    """Semi-join a dimension to a small fact table's key hashes, which are eight bytes each for any key length."""
    key_hashes_df = F.broadcast(fact_df.select(F.xxhash64(*on).alias("_wanted")))
    return dimension_df.join(
        key_hashes_df, F.xxhash64(*on) == F.col("_wanted"), "left_semi"
    )


def _filter_by_bloom(
    fact_df: DataFrame, n_facts: int, dimension_df: DataFrame, on: Sequence[str]
) -> DataFrame:
    """Filter a dimension with a Bloom filter of the fact keys, keeping all matches and some false positives."""
    n_words = min(
        math.ceil(n_facts / _BLOOM_KEYS_PER_WORD),
        broadcast_bytes(fact_df) // (2 * _BYTES_PER_VALUE),
    )
    if n_facts > n_words * _BLOOM_MAX_KEYS_PER_WORD:
        return dimension_df
    key_hash = F.xxhash64(*on)
    word_index = F.pmod(key_hash, n_words)
    first_bit, second_bit = (
        F.call_function(
            "shiftleft", F.lit(1).cast("long"), F.hash(key_hash, F.lit(seed))
        )
        for seed in (0, 1)
    )
    mask = first_bit.bitwiseOR(second_bit)
    bloom_df = F.broadcast(
        fact_df.groupBy(word_index.alias("_word")).agg(F.bit_or(mask).alias("_bits"))
    )
    return dimension_df.join(
        bloom_df,
        (word_index == F.col("_word")) & (F.col("_bits").bitwiseAND(mask) == mask),
        "left_semi",
    )


def _measure_size_and_skew(
    df: DataFrame, on: Sequence[str]
) -> tuple[int, dict[int, int]]:
    """Compute the exact row count and a mapping of hot key hash to required task count in one pass."""
    sample_fraction = min(1.0, _HOT_KEY_MIN_SAMPLES / rows_per_task(df))
    samples_per_task = sample_fraction * rows_per_task(df)
    sampled_df = df.select(
        F.when(F.rand(seed=0) < sample_fraction, F.xxhash64(*on)).alias("key_hash")
    )
    counts_df = sampled_df.rollup("key_hash").agg(
        F.count("*").alias("n"), (F.grouping("key_hash") == 1).alias("is_total")
    )
    filtered_df = counts_df.filter(
        F.col("is_total") | (F.isnotnull("key_hash") & (F.col("n") > samples_per_task))
    )
    top_counts = filtered_df.orderBy(F.desc("is_total"), F.desc("n")).take(
        1 + _MAX_SALTED_KEYS
    )
    return sum(row.n for row in top_counts[:1]), {
        row.key_hash: math.ceil(row.n / samples_per_task) for row in top_counts[1:]
    }


def _salted_join(
    left_df: DataFrame,
    right_df: DataFrame,
    on: Sequence[str],
    hot_keys: Mapping[int, int],
) -> DataFrame:
    """Left-join ``right_df`` to ``left_df``, salting the left side's hot keys to spread them across tasks.

    Only right-side rows with hot keys are replicated. The salt is derived from the input partition ID, so
    identical rows are also spread out and task retries produce the same salts.
    """
    if not hot_keys:
        return left_df.join(right_df, list(on), "left")

    key_hash = F.xxhash64(*on)
    hot_hashes = list(hot_keys)
    task_counts = list(hot_keys.values())
    n_salts = F.when(
        key_hash.isin(hot_hashes),
        F.map_from_arrays(F.lit(hot_hashes), F.lit(task_counts))[key_hash],
    ).otherwise(1)
    salted_df = left_df.withColumn(_SALT, F.spark_partition_id() % n_salts)
    replicated_df = right_df.withColumn(
        _SALT, F.explode(F.sequence(F.lit(0), n_salts - 1))
    )
    return salted_df.join(replicated_df, [*on, _SALT], "left").drop(_SALT)


class Lookup:
    """A keyed lookup table of statistics to join back to the rows they describe.

    The table is checkpointed once and its size is estimated. Within the broadcast limit it is broadcast to
    avoid a shuffle; otherwise it uses a salted shuffle join. Key matching is null-safe.
    """

    def __init__(self, table: DataFrame, on: Sequence[str]) -> None:
        self.table = checkpoint(table)
        self._on = list(on)
        self._values = [name for name in table.columns if name not in on]
        self._is_small = (
            self.table.agg(F.sum(estimate_row_bytes(table.schema))).first()[0] or 0
        ) <= broadcast_bytes(table)
        # A struct makes the join null-safe and turns a composite key into a single column.
        keyed_df = self.table.select(F.struct(*on), *self._values)
        self._keyed = (
            F.broadcast(keyed_df) if self._is_small else keyed_df.hint("merge")
        )

    def attach(self, df: DataFrame) -> DataFrame:
        """Join the table's value columns to ``df``, which must contain the key columns."""
        return self._join(
            df.withColumn(_KEY, F.struct(*self._on)), _KEY, self._values
        ).drop(_KEY)

    def look_up(
        self, df: DataFrame, lookup_keys: Mapping[str, Sequence[Column]]
    ) -> DataFrame:
        """Add one column per ``lookup_keys`` entry, joining on its key expressions. Requires a single value column."""
        struct_keys = {
            f"{_KEY}_{name}": F.struct(
                *[
                    expr.alias(field)
                    for expr, field in zip(key_exprs, self._on, strict=True)
                ]
            )
            for name, key_exprs in lookup_keys.items()
        }
        df = df.withColumns(struct_keys)
        for name, key_column in zip(lookup_keys, struct_keys):
            df = self._join(df, key_column, [name])
        return df.drop(*struct_keys)

    def _join(
        self, df: DataFrame, key_column: str, value_columns: Sequence[str]
    ) -> DataFrame:
        lookup_df = self._keyed.toDF(key_column, *value_columns)
        return _salted_join(
            df,
            lookup_df,
            [key_column],
            {} if self._is_small else _measure_size_and_skew(df, [key_column])[1],
        )


def attach_statistics(
    df: DataFrame, stats_df: DataFrame, by: Sequence[str]
) -> DataFrame:
    """Join the result of ``df.groupBy(*by).agg(...)`` back to every row of ``df``."""
    if by:
        return Lookup(stats_df, by).attach(df)
    global_stats = stats_df.select(F.struct("*")).scalar()
    return df.withColumn(_KEY, global_stats).select("*", f"{_KEY}.*").drop(_KEY)


def estimate_row_bytes(schema: StructType) -> Column:
    """Return an upper estimate of a row's broadcast size in bytes."""
    size = F.lit(_BYTES_PER_VALUE * len(schema)).cast("long")
    for field in schema:
        if not isinstance(field.dataType, AtomicType):
            raise TypeError(
                f"Column {field.name} is nested, so its size cannot be checked"
            )
        if isinstance(field.dataType, (StringType, BinaryType)):
            size += F.coalesce(F.octet_length(field.name), F.lit(0))
    return size

"""Joins, comparisons and upserts for yearly dimension snapshots."""

import datetime as dt
import re
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from parcelcast.functions.sql_text import quoted
from parcelcast.operators.joins import enrich
from parcelcast.operators.reshape import aggregate_columns, repeat_for

SNAPSHOT = "snapshot"
MONTH_LABEL_PATTERN = "[0-9]{4}(0[1-9]|1[0-2])"


@dataclass(frozen=True)
class Period:
    """A forecast month. Its rows are dated the first of the month and use that year's snapshot."""

    year: int
    month: int

    @classmethod
    def of(cls, label: str | int) -> "Period":
        """Parse a ``yyyyMM`` label."""
        if not re.fullmatch(MONTH_LABEL_PATTERN, str(label)):
            raise ValueError(f"A month is written yyyyMM, unlike {label}")
        return cls(*divmod(int(label), 100))

    @property
    def label(self) -> str:
        """The month formatted as ``yyyyMM``."""
        return f"{self.year}{self.month:02d}"

    @property
    def column(self) -> str:
        """The month's column name in a wide table."""
        return f"m{self.label}"

    @property
    def first_day(self) -> dt.date:
        """The first day of the month, used as the period's date."""
        return dt.date(self.year, self.month, 1)


def join_matching_snapshot(
    facts: DataFrame,
    snapshots: DataFrame,
    key: str,
    batch_column: str,
    matched: str | None = None,
) -> DataFrame:
    """Join each fact to the snapshot identified by ``batch_column``, regardless of the fact's own date."""
    return enrich(
        facts,
        snapshots.withColumnRenamed(SNAPSHOT, batch_column),
        [batch_column, key],
        matched=matched,
    )


def join_every_snapshot(
    facts: DataFrame,
    snapshots: DataFrame,
    key: str,
    years: Sequence[int],
    *,
    matched: str | None = None,
    unique_keys: bool = False,
) -> DataFrame:
    """Left join facts to each snapshot, giving one row per fact and snapshot. Unmatched rows get null attributes."""
    repeated = repeat_for(facts, SNAPSHOT, years)
    return enrich(
        repeated, snapshots, [SNAPSHOT, key], matched=matched, unique_keys=unique_keys
    )


def scoring_grid(
    entities: DataFrame,
    snapshots: DataFrame,
    key: str,
    periods: Sequence[Period],
    *,
    date: str,
    matched: str | None = None,
) -> DataFrame:
    """Build one row per entity and ``period``, with the period's first day in ``date`` and that year's attributes.

    Each snapshot is joined once and its months are exploded afterwards, so the monthly rows are never shuffled.
    """
    years = sorted({period.year for period in periods})
    months_by_year = []
    for year in years:
        months = [
            F.struct(
                F.lit(period.label).alias("period"), F.lit(period.first_day).alias(date)
            )
            for period in periods
            if period.year == year
        ]
        months_by_year += [F.lit(year), F.array(*months)]
    joined = join_every_snapshot(
        entities, snapshots, key, years, matched=matched, unique_keys=True
    )
    return joined.select("*", F.inline(F.create_map(*months_by_year)[F.col(SNAPSHOT)]))


def count_changes(
    old: DataFrame, new: DataFrame, key: str, columns: Sequence[str]
) -> DataFrame:
    """Count unchanged, changed, newly populated, newly null and still null values per column for shared keys."""
    joined = old.alias("old").join(new.alias("new"), key)
    counts = {
        "n_same": "count_if(old.{column} = new.{column})",
        "n_changed": "count_if(old.{column} != new.{column})",
        "n_gained": "count_if(old.{column} IS NULL AND new.{column} IS NOT NULL)",
        "n_lost": "count_if(old.{column} IS NOT NULL AND new.{column} IS NULL)",
        "n_both_missing": "count_if(old.{column} IS NULL AND new.{column} IS NULL)",
    }
    return aggregate_columns(joined, columns, counts)


def merge_snapshot(
    current: DataFrame, incoming: DataFrame, year: int, key: str, columns: Sequence[str]
) -> DataFrame:
    """Upsert a snapshot into the current records, which track their ``snapshot`` and last ``action``.

    An incoming row overwrites the entire record, even with nulls. The action becomes ``inserted``, ``updated`` or
    ``unchanged``, or ``retained`` for an older record missing from the snapshot. Records from a later snapshot,
    and those already written by this one, are left untouched, so the merge is idempotent.
    """
    values = F.expr(f"struct({', '.join(map(quoted, columns))})")
    joined = current.select(key, SNAPSHOT, "action", values.alias("_old")).join(
        incoming.select(key, values.alias("_new")), key, "full"
    )
    old = F.col("_old")
    new = F.col("_new")
    stored_year = F.col(SNAPSHOT)
    is_up_to_date = (stored_year > year) | (
        (stored_year == year) & (new.isNull() | (old == new))
    )
    keep_existing = F.coalesce(is_up_to_date, F.lit(False)) | new.isNull()
    action = (
        F.when(is_up_to_date, F.col("action"))
        .when(old.isNull(), "inserted")
        .when(new.isNull(), "retained")
        .when(old == new, "unchanged")
        .otherwise("updated")
    )
    merged = joined.select(
        key,
        F.when(keep_existing, stored_year).otherwise(year).alias(SNAPSHOT),
        action.alias("action"),
        F.when(keep_existing, old).otherwise(new).alias("_values"),
    )
    return merged.select(key, SNAPSHOT, "action", "_values.*")

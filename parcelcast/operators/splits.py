"""Train/validation splits."""

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from parcelcast.functions.draws import assign_fold, uniform_draw

SPLIT = "split"
TRAIN = "train"
VALID = "valid"


def split_by_date(df: DataFrame, column: str, cutoff: dt.date) -> DataFrame:
    """Add ``split``, assigning rows on or after ``cutoff`` to validation and earlier or undated rows to training."""
    return _with_split(df, F.col(column) >= F.lit(cutoff))


def split_holdout(
    df: DataFrame, keys: Sequence[str], fraction: float, seed: int
) -> DataFrame:
    """Add ``split``, assigning each key to validation with probability ``fraction``, reproducibly across runs."""
    if not 0 <= fraction <= 1:
        raise ValueError(f"The holdout fraction must be from 0 to 1, not {fraction}")
    return _with_split(df, uniform_draw(keys, seed) < fraction)


def split_by_fold(df: DataFrame, key: str, n_folds: int, fold: int) -> DataFrame:
    """Add ``split``, assigning rows whose integer ``key`` falls in ``fold`` to validation. No key spans both sets."""
    return _with_split(df, assign_fold(key, n_folds) == fold)


def is_validation_row(df: DataFrame | None = None) -> Column:
    """Return a predicate for validation rows. It is always false if ``df`` is given and has no ``split`` column."""
    return F.col(SPLIT) == VALID if df is None or SPLIT in df.columns else F.lit(False)


def strictly_between(column: str, low: float, high: float) -> Column:
    """Return a predicate for values between the bounds, both exclusive."""
    return (F.col(column) > low) & (F.col(column) < high)


def trim_outliers(df: DataFrame, column: str, low: float, high: float) -> DataFrame:
    """Keep the rows whose value lies strictly between the bounds."""
    return df.filter(strictly_between(column, low, high))


def _with_split(df: DataFrame, is_validation: Column) -> DataFrame:
    return df.withColumn(SPLIT, F.when(is_validation, VALID).otherwise(TRAIN))

"""Feature selection and categorical feature detection."""

from __future__ import annotations

from collections.abc import Collection, Sequence
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructType

from parcelcast.operators.columns import columns_of_type
from parcelcast.operators.profile import exact_profile


@dataclass(frozen=True)
class ScreeningRules:
    """Rules for dropping candidate columns and classifying features as categorical.

    Attributes:
        excluded: Columns that are never used as features.
        numeric_tokens: A feature whose name contains one of these substrings is never categorical.
        sparse_above: A column is dropped if its null fraction is strictly above this threshold.
        categorical_below: Exclusive upper bound on a categorical feature's cardinality, counting null as a value.
    """

    excluded: tuple[str, ...] = ()
    numeric_tokens: tuple[str, ...] = ()
    sparse_above: float = 0.98
    categorical_below: int = 1000

    def is_sparse(self) -> Column:
        """Return a predicate that flags sparse columns in a profile with n_missing and n_rows."""
        return F.coalesce(
            F.try_divide("n_missing", "n_rows") > self.sparse_above, F.lit(False)
        )


@dataclass(frozen=True)
class FeatureSelection:
    """Column names grouped by screening result, each group in table order."""

    selected: tuple[str, ...]
    categorical: tuple[str, ...] = ()
    sparse: tuple[str, ...] = ()
    constant: tuple[str, ...] = ()

    @classmethod
    def from_screen(
        cls, screening_df: DataFrame, candidates: Sequence[str]
    ) -> FeatureSelection:
        """Build a selection from the output of :func:`screen_columns`, which has one row per candidate."""
        flags = ("selected", "categorical", "sparse", "constant")
        flags_by_column = {
            row.column_name: row
            for row in screening_df.select("column_name", *flags).collect()
        }
        return cls(
            **{
                flag: tuple(name for name in candidates if flags_by_column[name][flag])
                for flag in flags
            }
        )

    def to_encode(self, schema: StructType) -> tuple[str, ...]:
        """Return the features that need encoding: categorical features and string features of any cardinality."""
        string_columns = columns_of_type(schema, StringType)
        return tuple(
            name
            for name in self.selected
            if name in self.categorical or name in string_columns
        )

    def without(self, dropped: Collection[str]) -> FeatureSelection:
        """Return a copy of this selection without the ``dropped`` features."""
        return replace(
            self,
            selected=tuple(name for name in self.selected if name not in dropped),
            categorical=tuple(name for name in self.categorical if name not in dropped),
        )


def is_constant() -> Column:
    """Return a predicate on n_distinct for columns with one distinct non-null value, such as a true-or-null flag."""
    return F.col("n_distinct") == 1


def screen_columns(
    df: DataFrame, candidates: Sequence[str], rules: ScreeningRules
) -> DataFrame:
    """Return each candidate's exact profile with sparse, constant, excluded, selected and categorical flags.

    Run this before replacing nulls with a sentinel, which would hide them from the profile.
    """
    name = F.col("column_name")
    tokens = F.lit(list(rules.numeric_tokens)).cast("array<string>")
    has_numeric_token = F.exists(tokens, lambda token: name.contains(token))
    is_low_cardinality = F.col("n_distinct_with_null") < rules.categorical_below
    return (
        exact_profile(df, candidates)
        .withColumns(
            {
                "sparse": rules.is_sparse(),
                "constant": is_constant(),
                "excluded": name.isin(*rules.excluded),
            }
        )
        .withColumn(
            "selected", ~(F.col("sparse") | F.col("constant") | F.col("excluded"))
        )
        .withColumn(
            "categorical", F.col("selected") & is_low_cardinality & ~has_numeric_token
        )
    )


def select_features(
    df: DataFrame, candidates: Sequence[str], rules: ScreeningRules
) -> FeatureSelection:
    """Screen the candidate columns and return their names grouped by result."""
    return FeatureSelection.from_screen(
        screen_columns(df, candidates, rules), candidates
    )

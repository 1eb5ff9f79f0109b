"""An interpretable absolute-error model: a base prediction plus one effect per level of a few columns."""

from collections.abc import Sequence
from dataclasses import dataclass
from functools import reduce
from itertools import cycle, islice

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from parcelcast.operators.joins import Lookup
from parcelcast.operators.medians import lower_median, lower_medians
from parcelcast.operators.splits import SPLIT, is_validation_row
from parcelcast.sources.files import write_json
from parcelcast.sources.sinks import write_table
from parcelcast.workspace import checkpoint

_CURVE_SCHEMA = "iteration int, column_name string, train_mae double, valid_mae double"


@dataclass(frozen=True)
class GroupMedianModel:
    """A fitted group-median model and its learning curve.

    Attributes:
        start: The base prediction, which is the lower median of the training labels.
        effects: The cumulative ``effect`` of each ``level`` (a string, or null) of each ``column_name``.
        curve: train_mae and valid_mae after each ``iteration``, with the ``column_name`` that it used.
    """

    start: float | None
    effects: DataFrame
    curve: DataFrame

    def save(self, path: str) -> None:
        """Write the base prediction and the effects table under ``path``."""
        write_table(self.effects, f"{path}/effects")
        write_json(
            self.effects.sparkSession, f"{path}/start.json", {"start": self.start}
        )


def boost_group_medians(
    df: DataFrame,
    label: str,
    columns: Sequence[str],
    iterations: int,
    learning_rate: float,
) -> GroupMedianModel:
    """Cycle through ``columns``, adding each level's median training residual scaled by ``learning_rate``.

    ``df`` must contain labelled rows with a ``split`` column. Null is treated as its own level. The input is
    checkpointed once; residuals are computed from one lookup table of cumulative effects per column.
    """
    if iterations < 1 or not columns:
        raise ValueError("Boosting needs at least one iteration and one column")
    input_df = checkpoint(df.select(label, SPLIT, *columns))
    base_prediction = lower_median(input_df.filter(~is_validation_row()), label)
    effect_lookups: dict[str, Lookup] = {}

    def compute_residuals() -> DataFrame:
        effect_cols, joined_df = [], input_df
        for i, lookup in enumerate(effect_lookups.values()):
            joined_df = lookup.attach(joined_df).withColumnRenamed(
                "effect", f"_effect_{i}"
            )
            effect_cols.append(F.coalesce(f"_effect_{i}", F.lit(0.0)))
        return joined_df.withColumn(
            "_residual",
            F.col(label) - sum(effect_cols, F.lit(base_prediction).cast("double")),
        )

    mae_exprs = [
        F.avg(F.when(in_split, F.abs("_residual")))
        for in_split in (~is_validation_row(), is_validation_row())
    ]
    curve = [(0, None, *compute_residuals().agg(*mae_exprs).first())]
    for iteration, column in enumerate(islice(cycle(columns), iterations), start=1):
        medians_df = lower_medians(
            compute_residuals().filter(~is_validation_row()), "_residual", [column]
        )
        updates_df = medians_df.select(
            column, (learning_rate * F.col("median")).alias("effect")
        )
        if column in effect_lookups:
            updates_df = (
                updates_df.union(effect_lookups[column].table)
                .groupBy(column)
                .agg(F.sum("effect").alias("effect"))
            )
        effect_lookups[column] = Lookup(updates_df, [column])
        curve.append((iteration, column, *compute_residuals().agg(*mae_exprs).first()))

    per_column_dfs = (
        lookup.table.select(
            F.lit(name).alias("column_name"),
            F.col(name).cast("string").alias("level"),
            "effect",
        )
        for name, lookup in effect_lookups.items()
    )
    effects_df = reduce(DataFrame.union, per_column_dfs)
    return GroupMedianModel(
        base_prediction,
        effects_df,
        df.sparkSession.createDataFrame(curve, _CURVE_SCHEMA),
    )

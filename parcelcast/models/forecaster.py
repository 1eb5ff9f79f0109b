"""An ensemble packaged with its feature preprocessing, so that it can score raw rows."""

from __future__ import annotations

import uuid
from collections.abc import Mapping, Sequence
from dataclasses import dataclass, replace

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from parcelcast.functions.draws import assign_fold
from parcelcast.functions.sql_text import quoted
from parcelcast.models.booster import Booster, predict_boosters, compute_staged_errors
from parcelcast.models.boosting import Examples, fit_boosters
from parcelcast.models.settings import BoostingSettings
from parcelcast.operators.columns import columns_of_type, require_columns
from parcelcast.operators.encoding import NO_FOLD, TargetEncoder
from parcelcast.operators.impute import fill_sentinel
from parcelcast.operators.medians import lower_median
from parcelcast.operators.screening import FeatureSelection
from parcelcast.operators.splits import is_validation_row
from parcelcast.sources import files

PREDICTION = "prediction"
ENCODING_FOLDS = 5


@dataclass(frozen=True)
class ColumnRoles:
    """The non-feature columns of a training table.

    Attributes:
        label: The target column.
        keys: The columns that uniquely identify a row.
        entity: An integer ID that keeps related rows in the same encoding fold to prevent target leakage.
    """

    label: str
    keys: tuple[str, ...]
    entity: str


@dataclass(frozen=True)
class FeatureSpace:
    """The transformation from feature columns to model inputs.

    Missing values are filled with -999, and ``numeric`` features are passed through. ``encoded`` features are target
    encoded as the smoothed fraction of each category's training labels above the median, which is robust to outliers.
    """

    features: tuple[str, ...]
    numeric: tuple[str, ...]
    encoded: tuple[str, ...]
    encoding: TargetEncoder | None

    @property
    def input_features(self) -> tuple[str, ...]:
        """The feature names in model input order."""
        return self.numeric + self.encoded

    def with_inputs(
        self, df: DataFrame, output_col: str, held_out: Column | None = None
    ) -> DataFrame:
        """Replace the feature columns with one float32 array column. Raise an error if ``df`` lacks a feature."""
        require_columns(df, self.features, "The table to score")
        features_df = fill_sentinel(df, self.features)
        encoded_cols = {feature: f"_encoded_{feature}" for feature in self.encoded}
        if self.encoding:
            features_df = self.encoding.apply(features_df, encoded_cols, held_out)
        inputs_sql = ", ".join(
            f"CAST({quoted(column)} AS float)"
            for column in (*self.numeric, *encoded_cols.values())
        )
        assembled_df = features_df.withColumn(
            output_col, F.expr(f"CAST(array({inputs_sql}) AS array<float>)")
        )
        return assembled_df.drop(*self.features, *encoded_cols.values())

    def inputs_of(
        self, spark: SparkSession, variants: Sequence[Mapping[str, int]]
    ) -> list[dict[int, float]]:
        """Convert each variant to model input values keyed by input index. All variants must set the same features."""
        groups = (self.features, self.numeric, self.encoded)
        subspace = FeatureSpace(
            *(tuple(name for name in names if name in variants[0]) for names in groups),
            self.encoding,
        )
        structs = [
            F.struct(*(F.lit(value).alias(name) for name, value in variant.items()))
            for variant in variants
        ]
        variants_df = (
            spark.range(0, 1, 1, 1)
            .select(F.posexplode(F.array(*structs)))
            .select("pos", "col.*")
        )
        indices = [
            idx
            for idx, name in enumerate(self.input_features)
            if name in subspace.features
        ]
        return [
            dict(zip(indices, row.inputs))
            for row in sorted(subspace.with_inputs(variants_df, "inputs").collect())
        ]


@dataclass(frozen=True)
class TrainingSet:
    """Rows prepared for training, with the lower median of the training labels as the baseline forecast."""

    space: FeatureSpace
    examples: Examples
    median_label: float

    @classmethod
    def prepare(
        cls, df: DataFrame, selection: FeatureSelection, roles: ColumnRoles
    ) -> TrainingSet:
        """Encode labelled rows. If there is a ``split`` column, only training rows are used for fitting.

        ``df`` is read several times, so it should be materialised.
        """
        is_validation = is_validation_row(df)
        train_df = df.filter(~is_validation)
        median = lower_median(train_df, roles.label)
        if median is None:
            raise ValueError("There are no training rows")

        string_cols = columns_of_type(df.schema, StringType)
        numeric = tuple(name for name in selection.selected if name not in string_cols)
        encoded = selection.to_encode(df.schema)
        fold = assign_fold(roles.entity, ENCODING_FOLDS)
        above_median = (F.col(roles.label) > median).cast("double")
        encoder = None
        if encoded:
            imputed_df = fill_sentinel(train_df, encoded)
            encoder = TargetEncoder.fit(
                imputed_df, encoded, above_median, fold=fold, n_folds=ENCODING_FOLDS
            )

        space = FeatureSpace(selection.selected, numeric, encoded, encoder)
        assembled_df = space.with_inputs(
            df, "_inputs", held_out=F.when(is_validation, NO_FOLD).otherwise(fold)
        )
        return cls(
            space,
            Examples.of(
                assembled_df, F.col("_inputs"), roles.label, roles.keys, is_validation
            ),
            median,
        )

    def baseline_mae(self) -> float | None:
        """Return the validation MAE of always predicting the median training label."""
        validation_df = self.examples.rows.filter("validates")
        return validation_df.agg(
            F.avg(F.abs(F.col("label") - self.median_label))
        ).first()[0]

    def fit(
        self, members: Sequence[BoostingSettings], checkpoint_dir: str | None = None
    ) -> Forecaster:
        """Train all ensemble members together. If ``checkpoint_dir`` is set, an interrupted run resumes from it."""
        return Forecaster(
            self.space, tuple(fit_boosters(self.examples, members, checkpoint_dir))
        )


@dataclass(frozen=True)
class Forecaster:
    """An ensemble of boosters over one feature space. Its prediction is their unweighted mean."""

    space: FeatureSpace
    members: tuple[Booster, ...]

    def cut_to_best(self) -> Forecaster:
        """Return the ensemble with each member truncated to the round with its lowest validation error."""
        return replace(
            self,
            members=tuple(member.cut(member.best_round) for member in self.members),
        )

    def predict(self, df: DataFrame, with_members: bool = False) -> DataFrame:
        """Replace the feature columns with ``prediction``, plus ``member_<seed>`` columns if ``with_members``."""
        scored_df = self.space.with_inputs(df, "_each").withColumn(
            "_each", predict_boosters(self.members, F.col("_each"))
        )
        preds = [F.col("_each")[idx] for idx in range(len(self.members))]
        member_cols = dict(zip(self.member_columns, preds)) if with_members else {}
        return scored_df.withColumns(
            {**member_cols, PREDICTION: sum(preds[1:], preds[0]) / len(preds)}
        ).drop("_each")

    def predict_variants(
        self, df: DataFrame, variants: Mapping[str, Mapping[str, int]]
    ) -> DataFrame:
        """Replace the feature columns with one prediction column per variant, named after the variant.

        All variants supply the same few features missing from ``df``, such as date parts. Each row is still
        encoded and sent to Python only once.
        """
        overrides = list(variants.values())
        features_df = df.withColumns(
            {name: F.lit(value) for name, value in overrides[0].items()}
        )
        assembled_df = self.space.with_inputs(features_df, "_each")
        preds = predict_boosters(
            self.members,
            F.col("_each"),
            self.space.inputs_of(df.sparkSession, overrides),
        )
        n = len(self.members)
        sum_exprs = (
            " + ".join(f"_each[{idx * n + member}]" for member in range(n))
            for idx in range(len(variants))
        )
        mean_cols = {
            name: F.expr(sum_expr) / n for name, sum_expr in zip(variants, sum_exprs)
        }
        return (
            assembled_df.withColumn("_each", preds).withColumns(mean_cols).drop("_each")
        )

    def errors_by_round(self, df: DataFrame, label: str, by: str) -> DataFrame:
        """Compute each member's ``mae`` after every round, grouped by ``seed``, ``iteration`` and ``by`` as a string.

        All rounds are evaluated in a single pass over the labelled rows.
        """
        assembled_df = self.space.with_inputs(df.dropna(subset=label), "_inputs")
        return compute_staged_errors(
            self.members, assembled_df, F.col("_inputs"), label, by
        )

    @property
    def member_columns(self) -> list[str]:
        """The name of each member's prediction column."""
        return [f"member_{member.settings.seed}" for member in self.members]

    def importance(self) -> dict[str, float]:
        """Return each feature's fraction of split gain, averaged over members and sorted descending, then by name."""
        importances = dict.fromkeys(self.space.features, 0.0)
        input_importances = np.mean(
            [member.input_shares() for member in self.members], axis=0
        )
        for feature, share in zip(
            self.space.input_features, input_importances.tolist()
        ):
            importances[feature] += share
        return dict(sorted(importances.items(), key=lambda item: (-item[1], item[0])))

    def save(self, spark: SparkSession, path: str) -> None:
        """Write the feature lists, encodings and trees to ``path``, atomically replacing any existing model."""
        space = self.space
        encoding_dir = f"encoding-{uuid.uuid4().hex}"
        if space.encoding:
            space.encoding.save(f"{path}/{encoding_dir}")
        data = {
            "features": space.features,
            "numeric": space.numeric,
            "encoded": space.encoded,
            "encoding": encoding_dir if space.encoding else None,
            "members": [member.to_json() for member in self.members],
        }
        files.write_json(spark, f"{path}/model.json", data)

    @staticmethod
    def exists(spark: SparkSession, path: str) -> bool:
        """Return whether :meth:`save` has finished writing a model to ``path``."""
        return files.exists(spark, f"{path}/model.json")

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> Forecaster:
        """Read a model written by :meth:`save`."""
        data = files.read_json(spark, f"{path}/model.json")
        encoder = (
            TargetEncoder.load(spark, f"{path}/{data['encoding']}")
            if data["encoding"]
            else None
        )
        space = FeatureSpace(
            tuple(data["features"]),
            tuple(data["numeric"]),
            tuple(data["encoded"]),
            encoder,
        )
        return cls(space, tuple(map(Booster.from_json, data["members"])))

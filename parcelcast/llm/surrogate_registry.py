"""Assign a unique surrogate to each name, street and date of birth in a corpus.

These surrogates are sampled from small pools, so collisions are possible. In each iteration, every unassigned value
proposes its first unused candidate, and each candidate is assigned to one value. The result depends only on the secret
and the set of values.
"""

from functools import partial

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from parcelcast.llm.batches import with_arrow_columns
from parcelcast.llm.entities import Entity
from parcelcast.llm.person_names import UNKNOWN
from parcelcast.llm.staging import materialize, materialize_with_metrics
from parcelcast.llm.surrogates import (
    ATTEMPTS_PER_LENGTH,
    KeyedSampler,
    SurrogateGenerator,
)
from parcelcast.shipping import register_pickle_by_value

register_pickle_by_value(__name__)

_KEY_COLUMNS = ["kind", "value"]


def with_unique_surrogates(mentions: DataFrame, choices: KeyedSampler) -> DataFrame:
    """Add a ``surrogate`` column that is unique per value and never equals an original value.

    ``mentions`` must have ``kind``, ``value`` and ``gender`` columns, and is read twice. A name that occurs with both
    genders gets a gender-neutral surrogate.
    """
    known_gender = F.nullif(F.col("gender"), F.lit(UNKNOWN))
    gender = F.when(
        F.min(known_gender) == F.max(known_gender), F.min(known_gender)
    ).otherwise(UNKNOWN)
    values, n_pending = _materialize_with_count(
        mentions.groupBy(_KEY_COLUMNS).agg(gender.alias("gender"))
    )
    originals = values.select(F.col("value").alias("surrogate"))
    pending = values.withColumn("attempt", F.lit(0))
    assigned = values.select(*_KEY_COLUMNS, F.col("value").alias("surrogate")).limit(0)
    while n_pending:
        proposals = materialize(
            _propose_surrogates(
                pending, originals.union(assigned.select("surrogate")), choices
            )
        )
        winners = (
            proposals.dropna(subset="surrogate")
            .groupBy("surrogate")
            .agg(F.min(F.struct(*_KEY_COLUMNS)).alias("winner"))
        )
        accepted, n_accepted = _materialize_with_count(
            winners.select("winner.*", "surrogate")
        )
        assigned = assigned.union(accepted)
        n_pending = n_pending - n_accepted
        pending = proposals.drop("surrogate").join(accepted, _KEY_COLUMNS, "left_anti")
    return mentions.join(assigned, _KEY_COLUMNS)


def _materialize_with_count(df: DataFrame) -> tuple[DataFrame, int]:
    materialized, metrics = materialize_with_metrics(df, n_rows=F.count("*"))
    return materialized, metrics["n_rows"]


def _propose_surrogates(
    pending: DataFrame, reserved: DataFrame, choices: KeyedSampler
) -> DataFrame:
    """Return the first unused candidate in each value's next batch, or null and the attempt to resume from."""
    n_partitions = pending.sparkSession.sparkContext.defaultParallelism
    requests = pending.repartition(n_partitions, *_KEY_COLUMNS).withColumns(
        {"word": F.col("value"), "request": F.struct("kind", "gender", "attempt")}
    )
    generated = with_arrow_columns(
        requests,
        ["word", "request"],
        partial(_generate_candidate_batch, choices),
        "draws array<string>",
    )
    candidates = generated.select(
        *_KEY_COLUMNS, F.posexplode("draws").alias("step", "surrogate")
    )
    unused = candidates.join(reserved, "surrogate", "left_anti")
    first_unused = unused.groupBy(_KEY_COLUMNS).agg(
        F.min(F.struct("step", "surrogate")).alias("bid")
    )
    attempt = F.col("attempt") + F.coalesce("bid.step", F.lit(ATTEMPTS_PER_LENGTH))
    return pending.join(first_unused, _KEY_COLUMNS, "left").select(
        *_KEY_COLUMNS, "gender", attempt.alias("attempt"), "bid.surrogate"
    )


def _generate_candidate_batch(
    choices: KeyedSampler, values: pa.Array, requests: pa.Array
) -> list[list[list[str]]]:
    draw = SurrogateGenerator(choices, "", []).draw
    candidates = []
    for value, request in zip(values.to_pylist(), requests.to_pylist()):
        entity = Entity(0, len(value), request["kind"], request["gender"])
        candidates.append(
            [
                draw(entity, value, request["attempt"] + step)
                for step in range(ATTEMPTS_PER_LENGTH)
            ]
        )
    return [candidates]

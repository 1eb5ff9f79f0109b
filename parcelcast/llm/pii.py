"""Replace personal data (PII) with surrogates that are consistent across a corpus."""

import logging
from collections.abc import Iterable, Sequence
from functools import partial

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from parcelcast.llm.batches import find_matching_rows, with_arrow_columns
from parcelcast.llm.entities import ENTITY_HINT, find_entities, replace_mentions
from parcelcast.llm.staging import materialize, materialize_with_metrics
from parcelcast.llm.surrogate_registry import with_unique_surrogates
from parcelcast.llm.surrogates import KeyedSampler, SurrogateGenerator
from parcelcast.shipping import register_pickle_by_value

register_pickle_by_value(__name__)

# Spark redacts config values from its logs when the key contains "secret".
SECRET_CONFIG_KEY = "spark.parcelcast.surrogateSecret"
_INSECURE_DEFAULT_SECRET = "for trial runs only"


def get_session_secret(spark: SparkSession) -> str:
    """Return the configured secret, or warn and use a public default that leaves the original numbers recoverable."""
    if secret := spark.conf.get(SECRET_CONFIG_KEY, None):
        return secret
    logging.getLogger(__name__).warning(
        "Set %s: surrogates under the trial secret can be reversed", SECRET_CONFIG_KEY
    )
    return _INSECURE_DEFAULT_SECRET


def replace_personal_data(docs: DataFrame, secret: str) -> DataFrame:
    """Replace PII in ``text`` and add ``entities``: each surrogate's ``kind``, ``start`` and ``end`` in the new text.

    Names, dates of birth, street, e-mail and IP addresses, phone, card, bank account and social security numbers, and
    assigned credentials are replaced. Each name, date and street maps to one unique surrogate across ``docs``, which
    differs from all original values and may change when ``docs`` changes. The other kinds are permuted: for a given
    secret, a value gets the same surrogate in every document, unless it collides with another value in that document.

    ``docs`` is read twice, first to extract names, dates and streets, and must return the same texts both times.

    Null texts and texts with no detected PII are unchanged. Other columns pass through, except an existing
    ``entities`` column.
    """
    output_schema = (
        "text string, entities array<struct<kind: string, start: long, end: long>>"
    )
    sampler = KeyedSampler(secret)
    return with_arrow_columns(
        _with_global_surrogates(docs, sampler),
        ["text", "entities"],
        partial(_pseudonymise_batch, sampler),
        output_schema,
    )


def pseudonymise(docs: DataFrame, secret: str) -> DataFrame:
    """Apply :func:`replace_personal_data`, keeping exactly the input columns and updating ``n_chars`` if present."""
    without_text = F.struct("*").withField("text", F.lit(""))
    replaced = replace_personal_data(
        docs.select(without_text.alias("row"), "text"), secret
    )
    row = F.col("row").withField("text", F.col("text"))
    if "n_chars" in docs.columns:
        row = row.withField(
            "n_chars",
            F.when(F.size("entities") > 0, F.length("text")).otherwise(
                F.col("row.n_chars")
            ),
        )
    return replaced.select(row.alias("row")).select("row.*")


def pseudonymise_text(
    text: str, choices: KeyedSampler, agreed: Iterable[Sequence[str]] = ()
) -> tuple[str, list[tuple[str, int, int]]]:
    """Return the text with its PII replaced, and the ``(kind, start, end)`` span of each surrogate."""
    entities = find_entities(text)
    replacements = list(
        map(SurrogateGenerator(choices, text, entities, agreed).of, entities)
    )
    spans, offset = [], 0
    for entity, replacement in zip(entities, replacements):
        spans.append(
            (
                entity.kind,
                entity.start + offset,
                entity.start + offset + len(replacement),
            )
        )
        offset += len(replacement) - (entity.end - entity.start)
    return replace_mentions(text, entities, replacements), spans


def _with_global_surrogates(docs: DataFrame, choices: KeyedSampler) -> DataFrame:
    """Set ``entities`` to the kind, value and corpus-wide surrogate of each name, date and street in the text."""
    digest = F.unhex(F.sha2("text", 256))
    pooled_schema = "pooled array<struct<kind: string, value: string, gender: string>>"
    extracted = with_arrow_columns(
        docs.select(digest.alias("digest"), "text"),
        ["text"],
        partial(_extract_pooled_entities, choices),
        pooled_schema,
    )
    mentions, metrics = materialize_with_metrics(
        extracted.select("digest", F.inline("pooled")).distinct(), n_rows=F.count("*")
    )
    if not metrics["n_rows"]:
        return docs.withColumn("entities", F.lit(None).cast("array<array<string>>"))

    mappings = F.collect_list(F.array("kind", "value", "surrogate")).alias("agreed")
    mappings_by_digest = materialize(
        with_unique_surrogates(mentions, choices).groupBy("digest").agg(mappings)
    )
    # Nest both columns under the reserved name "entities" to avoid collisions with the caller's columns.
    lookup = mappings_by_digest.select(F.struct("digest", "agreed").alias("entities"))
    joined = docs.drop("entities").join(
        lookup, digest == F.col("entities.digest"), "left"
    )
    return joined.withColumn("entities", F.col("entities.agreed"))


def _extract_pooled_entities(
    choices: KeyedSampler, batch: pa.Array
) -> list[list[list[tuple]]]:
    pooled = [[]] * len(batch)
    for row in find_matching_rows(batch, ENTITY_HINT):
        text = batch[row].as_py()
        pooled[row] = SurrogateGenerator(
            choices, text, find_entities(text)
        ).pooled_values()
    return [pooled]


def _pseudonymise_batch(
    choices: KeyedSampler, batch: pa.Array, agreed: pa.Array
) -> tuple[list[str | None], list[list[tuple]]]:
    texts = batch.to_pylist()
    spans = [[]] * len(batch)
    for row in find_matching_rows(batch, ENTITY_HINT):
        texts[row], spans[row] = pseudonymise_text(
            texts[row], choices, agreed[row].as_py() or ()
        )
    return texts, spans

"""Pipeline that turns raw documents into a tokenized training mixture.

Each stage takes ``(spark, docs, sf_dir)``, where ``docs`` is the previous stage's output and ``sf_dir`` is the
directory of input tables. Every stage except the last preserves the columns of ``docs``.
"""

from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession

from parcelcast.llm.jobs import TRAINING_MIX, read_table
from parcelcast.llm.mixing import select_mixture
from parcelcast.llm.near_dedup import drop_near_duplicates
from parcelcast.llm.pii import pseudonymise, get_session_secret
from parcelcast.llm.quality import drop_low_quality_documents, fit_quality_rules
from parcelcast.llm.staging import materialize
from parcelcast.llm.tokenization import encode_documents, load_model

# Cap at one epoch so that mixing does not reintroduce duplicates after deduplication.
SINGLE_EPOCH_MIX = replace(TRAINING_MIX, budget_share=0.8, max_epochs=1.0)


def filter_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop null or empty texts and documents that fail the fixed rules or the rules learned from ``labels``."""
    return drop_low_quality_documents(
        docs, fit_quality_rules(docs, read_table(spark, sf_dir, "labels"))
    )


def deduplicate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop duplicate rows and keep the smallest id per near-duplicate cluster. Texts with no words are all kept."""
    return drop_near_duplicates(docs)


def replace_personal_data(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Replace PII with surrogate values. No rows are dropped, and null texts stay null."""
    return pseudonymise(docs, get_session_secret(spark))


def mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Sample to 80% of the word count using the target weights. Null languages and sources get the default weight."""
    return select_mixture(docs, SINGLE_EPOCH_MIX)


def tokenize(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace each text with its token ids and flag whether they round-trip. Null texts have no tokens."""
    return encode_documents(docs, load_model(), verify=True)


STAGES = [
    ("quality_rules", filter_quality),
    ("near_dedup", deduplicate),
    ("pii", replace_personal_data),
    ("mixing", mix),
    ("sentencepiece", tokenize),
]


def run_pipeline(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on ``documents``, materializing each stage's output to shared storage as Parquet."""
    docs = read_table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir))
    return docs

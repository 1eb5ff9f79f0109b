"""Jobs that run the operators on the tables in an input directory, using production settings."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from parcelcast.llm.chat import ChatTemplate, format_conversations
from parcelcast.llm.fingerprints import Fingerprinter, with_fingerprints
from parcelcast.llm.html_text import extract_main_text
from parcelcast.llm.minmax import MinMaxHash
from parcelcast.llm.mixing import MixRecipe, compute_leaf_budgets, mix_sources
from parcelcast.llm.near_dedup import find_near_duplicate_groups
from parcelcast.llm.pii import replace_personal_data, get_session_secret
from parcelcast.llm.quality import assess_quality, fit_quality_rules
from parcelcast.llm.secret_scan import BASE_KINDS, find_secrets
from parcelcast.llm.substring_dedup import remove_repeated_passages
from parcelcast.llm.tokenization import encode_documents, load_model

# A corpus-sized mixture that upweights the curated domains relative to web data and allows up to two epochs per source.
TRAINING_MIX = MixRecipe(
    domain_of={f"src{i}": "reference" if i < 15 else "forums" for i in range(10, 20)},
    weights={
        "domain": {"web": 5.0, "reference": 3.0, "forums": 2.0},
        "lang": {"en": 5.0, "de": 2.0, "fr": 2.0, "es": 1.0},
    },
    max_epochs=2.0,
)


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a Parquet table from the input directory."""
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def document_fingerprints(
    spark: SparkSession, data_dir: str, *, sketch: Fingerprinter = Fingerprinter()
) -> DataFrame:
    """Compute each document's fingerprint, which can be stored instead of its text for later comparisons."""
    return with_fingerprints(read_table(spark, data_dir, "documents"), sketch).select(
        "doc_id", "fingerprint"
    )


def trimmed_texts(
    spark: SparkSession, data_dir: str, *, window_words: int = 13
) -> DataFrame:
    """Remove word n-grams that occur in an earlier document and report the removed spans."""
    return remove_repeated_passages(
        read_table(spark, data_dir, "documents"), window_words
    )


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove 13-grams that occur in an earlier document and return word counts and a hash of the remaining text."""
    deduped_df = trimmed_texts(spark, data_dir, window_words=13)
    return deduped_df.select(
        "doc_id", "n_words", "n_removed", F.sha2("text", 256).alias("kept_sha256")
    )


def token_ids(
    spark: SparkSession, data_dir: str, *, model_file: str | None = None
) -> DataFrame:
    """Encode each document as SentencePiece token IDs and check that they decode back to the original text."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    return encode_documents(docs, load_model(model_file), verify=True)


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract each page's main text and compute its length in code points."""
    pages = read_table(spark, data_dir, "pages").select("page_id", "url", "html")
    return extract_main_text(pages).withColumn("n_chars", F.length("text").cast("long"))


def formatted_chats(
    spark: SparkSession, data_dir: str, *, template: ChatTemplate = ChatTemplate()
) -> DataFrame:
    """Format conversations as training text with per-segment loss masks, and validate their turn order."""
    return format_conversations(read_table(spark, data_dir, "conversations"), template)


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group near-duplicate documents using a Jaccard similarity threshold of 0.8 on word bigrams."""
    return find_near_duplicate_groups(
        read_table(spark, data_dir, "documents"), MinMaxHash(shingle_words=2)
    )


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit quality rules on the ``labels`` table and return each document's counts and verdict."""
    docs = read_table(spark, data_dir, "documents")
    return assess_quality(
        docs, fit_quality_rules(docs, read_table(spark, data_dir, "labels"))
    )


def pseudonymised_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replace PII in each document with surrogate values and report their spans."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    return replace_personal_data(docs, get_session_secret(spark)).withColumn(
        "n_entities", F.size("entities").cast("long")
    )


def secret_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's secrets as ``kind:start:end``, with counts and a hash of the spans in ``BASE_KINDS``."""

    def filter_by_kind(*kinds: str) -> Column:
        return F.filter("secrets", lambda span: span.kind.isin(*kinds))

    def format_spans(spans: Column) -> Column:
        return F.array_join(
            F.transform(
                spans, lambda span: F.concat_ws(":", span.kind, span.start, span.end)
            ),
            ",",
        )

    return find_secrets(read_table(spark, data_dir, "documents")).select(
        "doc_id",
        *(
            F.size(filter_by_kind(kind)).cast("long").alias(f"n_{kind}")
            for kind in BASE_KINDS
        ),
        F.sha2(format_spans(filter_by_kind(*BASE_KINDS)), 256).alias("base_sha256"),
        format_spans(F.col("secrets")).alias("spans"),
    )


def mixture_budgets(
    spark: SparkSession, data_dir: str, *, recipe: MixRecipe = TRAINING_MIX
) -> DataFrame:
    """Return available and budgeted tokens per source and language, to preview a recipe before applying it."""
    return compute_leaf_budgets(read_table(spark, data_dir, "documents"), recipe)


def training_mixture(
    spark: SparkSession, data_dir: str, *, recipe: MixRecipe = TRAINING_MIX
) -> DataFrame:
    """Build the training mixture, with one row per sampled document and epoch."""
    return mix_sources(read_table(spark, data_dir, "documents"), recipe)

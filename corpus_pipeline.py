"""Five-stage pipeline that turns raw documents into training batches.

Each stage takes the Spark session, the previous stage's output and the source directory. Its output
is checkpointed as Parquet in the shared directory to avoid recomputation. Every stage returns empty
output for empty input, and extra columns of any name pass through until packing drops them.
"""

from pyspark.sql import DataFrame, SparkSession

from ledgersieve.llm import language, mixing, packing, pii, simhash
from ledgersieve.llm.queries import SOURCE_WEIGHTS, read_table
from ledgersieve.llm.tokens import Vocabulary
from ledgersieve.session import checkpoint_to_parquet


def keep_known_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep only documents confidently identified as one of the corpus's labelled languages.

    Null texts, texts without letters and ties between languages are dropped. If no row has a
    ``lang`` label to train on, all rows are dropped. Otherwise, classification depends only on a
    row's text, so duplicate rows get the same result.
    """
    return language.filter_identified_languages(docs, language.fit_dictionaries(docs))


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Deduplicate with SimHash, keeping the lowest id in each near-duplicate cluster.

    Identical rows count as duplicates, texts without words form one cluster, and null ids sort last.
    """
    return simhash.drop_near_duplicates(docs, shingle_words=3, max_distance=2)


def redact_personal_data(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Replace PII with placeholders that indicate its type. All rows and nulls are preserved."""
    return pii.redact_pii(docs)


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Upsample and downsample documents so each source has its target share of the word count.

    Copies keep their id. Null counts as a separate source, and duplicate rows are sampled alike.
    """
    return mixing.mix_sources(
        docs, mixing.plan_mix(docs, mixing.round_robin_weights(SOURCE_WEIGHTS))
    )


def pack_batches(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize the documents and assign each sequence a position in a batch.

    Every row is packed. Long texts are split into multiple sequences, and a null or empty text
    becomes a single end-of-text token.
    """
    return packing.pack_documents(docs, Vocabulary.load())


STAGES = [
    ("language_id", keep_known_languages),
    ("simhash_near_dedup", drop_near_duplicates),
    ("pii_redaction", redact_personal_data),
    ("source_mixing", mix_sources),
    ("packing", pack_batches),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` table in ``sf_dir`` and return the final output."""
    docs = read_table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs = checkpoint_to_parquet(stage(spark, docs, sf_dir))
    return docs

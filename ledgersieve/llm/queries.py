"""Queries that apply each operator to a full source table with production settings."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgersieve.llm import (
    html_text,
    language,
    licenses,
    mixing,
    neighbours,
    packing,
    pii,
    quality,
    simhash,
    substrings,
)
from ledgersieve.llm.documents import WORD_PATTERN, word_count
from ledgersieve.llm.tokens import Vocabulary
from ledgersieve.scaling.sizing import repartition_small_input
from ledgersieve.sources.extract import Extract

SOURCE_WEIGHTS = (1, 2, 3)
BASE_PII_KINDS = ("email", "ip", "card", "phone")


def read_table(spark: SparkSession, source: str, table: str) -> DataFrame:
    """Read a full table, repartitioning it if it has too few files to use all cores."""
    return repartition_small_input(Extract(spark, source).open(table))


def source_mix(spark: SparkSession, source: str) -> DataFrame:
    """Return the sampled word count per document, using round-robin source weights 1, 2, 3."""
    docs = read_table(spark, source, "documents")
    plan = mixing.plan_mix(docs, mixing.round_robin_weights(SOURCE_WEIGHTS))
    return (
        mixing.count_copies(docs, plan)
        .select("doc_id", word_count().alias("size"), "source_size", "target", "copies")
        .selectExpr(
            "doc_id",
            "size",
            "source_size",
            "target",
            "size * copies AS taken",
            "copies",
        )
    )


def repeated_passages(spark: SparkSession, source: str) -> DataFrame:
    """Count each document's words that repeat an earlier passage, and hash the remaining words."""
    deduped_df = substrings.remove_repeated_passages(
        Extract(spark, source).open("documents"), window=20
    )
    remaining_words = F.regexp_extract_all(
        F.coalesce("text", F.lit("")), F.lit(WORD_PATTERN), 0
    )
    digest = F.sha2(F.array_join(remaining_words, " "), 256)
    return deduped_df.select(
        "doc_id", "n_words", "n_removed", digest.alias("kept_sha256")
    )


def near_duplicate_groups(spark: SparkSession, source: str) -> DataFrame:
    """Return each document's SimHash fingerprint and the minimum ID in its near-duplicate group."""
    docs = read_table(spark, source, "documents")
    groups = simhash.simhash_components(docs, shingle_words=3, max_distance=2)
    return groups.withColumn(
        "fingerprint", F.lpad(F.lower(F.hex("fingerprint")), 16, "0")
    )


def document_languages(spark: SparkSession, source: str) -> DataFrame:
    """Predict each document's language, holding out 25% of documents from training for testing."""
    docs = read_table(spark, source, "documents")
    is_held_out = (F.crc32(F.col("doc_id").cast("string")) % 4).eqNullSafe(2)
    predictions = language.identify_language(
        docs, language.fit_dictionaries(docs.filter(~is_held_out))
    )
    return predictions.select(
        "doc_id", is_held_out.alias("held_out"), "lang_pred", "score", "accepted"
    )


def personal_data(spark: SparkSession, source: str) -> DataFrame:
    """Return each document's PII spans, with counts and a digest for the four base PII types."""

    def filter_spans(*kinds: str) -> Column:
        return F.filter("pii", lambda span: span["kind"].isin(*kinds))

    def format_spans(spans: Column) -> Column:
        formatted = F.transform(
            spans, lambda span: F.concat_ws(":", span.kind, span.start, span.end)
        )
        return F.array_join(formatted, ",")

    return pii.find_pii(read_table(spark, source, "documents")).select(
        "doc_id",
        *(
            F.size(filter_spans(kind)).cast("bigint").alias(f"n_{kind}")
            for kind in BASE_PII_KINDS
        ),
        F.sha2(format_spans(filter_spans(*BASE_PII_KINDS)), 256).alias("base_sha256"),
        format_spans(F.col("pii")).alias("spans"),
        F.array_max("pii.score").alias("max_score"),
    )


def document_quality(spark: SparkSession, source: str) -> DataFrame:
    """Return each document's statistics and quality result relative to its language and source."""
    count_cols = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")
    scored_df = quality.score_quality(read_table(spark, source, "documents"))
    return scored_df.select("doc_id", *count_cols, "base_failed", "kept", "distance")


def document_licenses(spark: SparkSession, source: str) -> DataFrame:
    """Return the licenses declared in each document and their match positions."""
    scanned_df = licenses.scan_licenses(read_table(spark, source, "documents"))
    return scanned_df.select("doc_id", "licenses", "license_matches")


def nearest_embeddings(spark: SparkSession, source: str) -> DataFrame:
    """Return the top 20 embeddings by inner product for each ``vec_id`` divisible by 20."""
    vectors = read_table(spark, source, "embeddings")
    queries = vectors.filter(F.col("vec_id") % 20 == 0)
    return neighbours.search(neighbours.build_index(vectors), queries, k=20)


def page_texts(spark: SparkSession, source: str) -> DataFrame:
    """Extract the title and visible text of each web page."""
    extracted_df = html_text.extract_text(read_table(spark, source, "pages"))
    return extracted_df.select("page_id", "url", "title", "text")


def training_batches(spark: SparkSession, source: str) -> DataFrame:
    """Tokenize all documents and assign each sequence to a batch and slot."""
    return packing.pack_documents(
        read_table(spark, source, "documents"), Vocabulary.load()
    )

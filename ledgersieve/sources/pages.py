"""Parse award records from the landed responses of a paginated search API."""

import uuid

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ledgersieve.functions.flags import holds
from ledgersieve.scaling.sizing import repartition_small_input
from ledgersieve.schemas import RAW_SCHEMAS
from ledgersieve.session import checkpoint
from ledgersieve.sources.extract import Extract

# Maps API field labels to award column names.
API_LABELS = {
    "Award ID": "award_id",
    "Recipient Name": "recipient_name",
    "Start Date": "start_date",
    "End Date": "end_date",
    "Award Amount": "award_amount",
    "Awarding Agency": "awarding_agency",
    "Awarding Sub Agency": "awarding_sub_agency",
    "Award Type": "award_type",
    "Funding Agency": "funding_agency",
    "Funding Sub Agency": "funding_sub_agency",
}
HTTP_OK = 200

_PAGE_KEYS = ("pull_id", "page_number")
_RECENCY_COLUMNS = ("fetched_at", "response_id")
_PAGES_PER_BLOCK = 65_536

# Parse results as variants to isolate malformed ones and avoid mistaking non-objects for objects.
_PAGE_SCHEMA = (
    "results array<variant>, page_metadata struct<page: int, hasNext: boolean>"
)
_RECORD_FIELDS = ", ".join(
    f"`{label}`: {'variant' if column == 'award_amount' else 'string'}"
    for label, column in API_LABELS.items()
)
_STRICT_JSON_OPTIONS = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}
# Randomly generated per process so that it cannot collide with a key in a response body.
_SENTINEL_KEY = f"end_{uuid.uuid4().hex}"


def read_responses(
    spark: SparkSession, location: str, pull_pattern: str | None = None
) -> DataFrame:
    """Read the ``award_pages`` table at ``location``, falling back to the JSON files there."""
    extract = Extract(spark, location)
    if extract.has("award_pages"):
        return extract.read("award_pages")
    return read_landed_pages(spark, location, pull_pattern)


def read_landed_pages(
    spark: SparkSession, landing_dir: str, pull_pattern: str | None = None
) -> DataFrame:
    """Read a directory of JSON files, one response per file, into the ``award_pages`` schema.

    By default each file is a separate pull, so no file supersedes another. Files with a page number
    are grouped into one pull if the regex ``pull_pattern`` matches the same text in their paths.
    """
    raw_df = spark.read.text(
        str(landing_dir),
        wholetext=True,
        pathGlobFilter="*.json*",
        recursiveFileLookup=True,
    )
    if raw_df.isEmpty():
        raise FileNotFoundError(f"no landed responses in {landing_dir}")
    path = F.col("_metadata.file_path")
    page_number = F.from_json("value", _PAGE_SCHEMA, _STRICT_JSON_OPTIONS)[
        "page_metadata"
    ]["page"]
    pull_match = F.regexp_substr(path, F.lit(pull_pattern).cast("string"))
    pull_key = F.coalesce(F.when(page_number.isNotNull(), pull_match), path)
    return raw_df.select(
        F.xxhash64(path).alias("response_id"),
        F.xxhash64(pull_key).alias("pull_id"),
        F.coalesce(page_number, F.lit(1)).alias("page_number"),
        F.col("_metadata.file_modification_time")
        .cast("timestamp_ntz")
        .alias("fetched_at"),
        F.lit(HTTP_OK).alias("status_code"),
        F.col("value").alias("body"),
    )


def get_unusable_responses(responses: DataFrame) -> DataFrame:
    """Return the full responses that cannot be loaded, with a ``reason`` column."""
    reason = (
        F.when(F.col("status_code") != HTTP_OK, "http_error")
        .when(~holds(F.col("body").rlike(r"\S")), "empty_body")
        .otherwise("not_a_json_object")
    )
    columns = RAW_SCHEMAS["award_pages"].names
    return responses.filter(~_is_usable()).select(*columns, reason.alias("reason"))


def extract_all_records(responses: DataFrame) -> DataFrame:
    """Extract award records from every usable response, including earlier fetches of a page."""
    return _extract_records(responses.filter(_is_usable()))


def extract_latest_records(responses: DataFrame) -> DataFrame:
    """Extract award records from the latest usable response for each page."""
    latest_body = F.max_by("body", F.struct(*_RECENCY_COLUMNS)).alias("body")
    return _extract_records(
        responses.filter(_is_usable()).groupBy(*_PAGE_KEYS).agg(latest_body)
    )


def parse_json_records(df: DataFrame, json_col: str = "value") -> DataFrame:
    """Parse a column with one JSON record per row, as in JSON Lines, into the ten award columns.

    Rows that are not JSON objects are dropped and unknown keys are ignored. A missing key or a
    non-numeric amount produces a null in that column only.
    """
    variant = F.explode(F.array(F.try_parse_json(json_col)))
    return _select_award_columns(
        _allow_duplicate_json_keys(df).select(variant.alias("result"))
    )


def build_page_manifest(responses: DataFrame) -> DataFrame:
    """Return one row per pull and page with its record count, running total and completeness flags.

    Running totals are computed within blocks of page numbers and then offset, so that no window
    partition exceeds 65,536 rows regardless of the size of the pull.
    """
    block_id = F.floor(F.col("page_number") / _PAGES_PER_BLOCK)
    page_counts_df = _compute_page_counts(responses).withColumn("block", block_id)
    block_stats_df = page_counts_df.groupBy("pull_id", "block").agg(
        F.sum("record_count").alias("records"),
        F.count_if(F.col("is_loaded") & (F.col("page_number") >= 1)).alias("loaded"),
        F.max(F.struct("page_number", "is_open_ended")).alias("last"),
    )
    pull_window = Window.partitionBy("pull_id")
    pull_stats_df = block_stats_df.select(
        "pull_id",
        "block",
        (F.sum("records").over(pull_window.orderBy("block")) - F.col("records")).alias(
            "records_before"
        ),
        F.sum("loaded").over(pull_window).alias("loaded"),
        F.max("last").over(pull_window).alias("last"),
    )
    block_window = Window.partitionBy("pull_id", "block").orderBy("page_number")
    last_page = F.col("last.page_number")
    is_pull_truncated = F.col("last.is_open_ended")
    return page_counts_df.join(pull_stats_df, ["pull_id", "block"]).select(
        *_PAGE_KEYS,
        "response_count",
        "is_loaded",
        "record_count",
        "has_next",
        (F.col("records_before") + F.sum("record_count").over(block_window)).alias(
            "running_total"
        ),
        ((F.col("page_number") == last_page) & is_pull_truncated).alias("is_truncated"),
        ((F.col("loaded") >= last_page) & ~is_pull_truncated).alias("pull_complete"),
    )


def find_incomplete_pulls(responses: DataFrame) -> DataFrame:
    """Return one row for each pull that is truncated or has failed or missing pages."""
    has_valid_page_number = F.col("page_number") >= 1
    last_page = F.max("page_number")
    return (
        _compute_page_counts(responses)
        .groupBy("pull_id")
        .agg(
            last_page.alias("last_page"),
            F.count_if(has_valid_page_number & ~F.col("is_loaded")).alias(
                "failed_pages"
            ),
            (F.greatest(last_page, F.lit(0)) - F.count_if(has_valid_page_number)).alias(
                "missing_pages"
            ),
            F.max_by("is_open_ended", "page_number").alias("is_truncated"),
        )
        .filter("failed_pages > 0 OR missing_pages > 0 OR is_truncated")
    )


def _is_usable() -> Column:
    """Check that a response has status 200 and its body is exactly one complete JSON object.

    Spark's parser ignores content after the first value. To detect it, the body is wrapped in an
    array that ends with a sentinel, and must parse as exactly one object followed by that sentinel.
    """
    sentinel = f'{{"{_SENTINEL_KEY}":true}}'
    wrapped_body = F.concat(F.lit("["), "body", F.lit(f",{sentinel}]"))
    round_trip_json = F.to_json(
        F.from_json(
            wrapped_body,
            f"array<struct<{_SENTINEL_KEY}: boolean>>",
            _STRICT_JSON_OPTIONS,
        )
    )
    return holds(
        (F.col("status_code") == HTTP_OK) & (round_trip_json == f"[{{}},{sentinel}]")
    )


def _parse_page() -> Column:
    return F.from_json("body", _PAGE_SCHEMA, _STRICT_JSON_OPTIONS)


def _allow_duplicate_json_keys(df: DataFrame) -> DataFrame:
    """Configure the session to keep the last value of a duplicate JSON key.

    By default, a duplicate key in one record would invalidate its entire page.
    """
    df.sparkSession.conf.set("spark.sql.variant.allowDuplicateKeys", "true")
    return df


def _variant_to_record(variant: Column) -> Column:
    """Cast a variant to a struct of the known fields, or null if it is not an object."""
    return variant.try_cast(f"struct<{_RECORD_FIELDS}>")


def _select_award_columns(results_df: DataFrame) -> DataFrame:
    # Use explode so that downstream filters do not repeat the record cast for each column.
    records_df = results_df.select(
        F.explode(F.array(_variant_to_record(F.col("result")))).alias("record")
    )
    is_numeric = F.schema_of_variant("award_amount").rlike("^(BIGINT|DECIMAL|DOUBLE)")
    return (
        records_df.filter(F.isnotnull("record"))
        .select(
            *(
                F.col("record")[label].alias(column)
                for label, column in API_LABELS.items()
            )
        )
        .withColumn(
            "award_amount", F.when(is_numeric, F.col("award_amount").try_cast("double"))
        )
    )


def _extract_records(usable_df: DataFrame) -> DataFrame:
    # explode_outer avoids the implicit empty-array filter, which would parse each body twice.
    results = F.explode_outer(_parse_page()["results"]).alias("result")
    return _select_award_columns(
        repartition_small_input(_allow_duplicate_json_keys(usable_df)).select(results)
    )


def _compute_page_counts(responses: DataFrame) -> DataFrame:
    """Count the responses per page and summarize the latest usable one. Bodies are parsed once."""
    repartitioned_df = repartition_small_input(_allow_duplicate_json_keys(responses))
    parsed_df = repartitioned_df.withColumn("page", F.when(_is_usable(), _parse_page()))
    record_count = F.array_size(
        F.filter("page.results", lambda result: _variant_to_record(result).isNotNull())
    )
    summary = F.struct(
        F.isnotnull("page").alias("is_loaded"),
        *_RECENCY_COLUMNS,
        F.coalesce(record_count, F.lit(0)).cast("bigint").alias("record_count"),
        holds(F.col("page.page_metadata.hasNext")).alias("has_next"),
    )
    return (
        checkpoint(parsed_df.select(*_PAGE_KEYS, summary.alias("outline")))
        .groupBy(*_PAGE_KEYS)
        .agg(F.count("*").alias("response_count"), F.max("outline").alias("latest"))
        .select(*_PAGE_KEYS, "response_count", "latest.*")
        .withColumn("is_open_ended", F.expr("has_next OR NOT is_loaded"))
    )

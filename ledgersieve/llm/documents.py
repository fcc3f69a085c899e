"""Shared operator helpers for word splitting, document keys and derived columns."""

from collections.abc import Callable, Iterator, Sequence
from typing import Any

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import DataType

# Words are delimited by ASCII whitespace, consistent with ``bytes.split``.
WORD_PATTERN = r"[^\x20\x09-\x0D]+"

_MIN_SURROGATE_ID = 2**62


def word_count(text: Column | str = "text") -> Column:
    """Count the words in a text, returning 0 for null."""
    return F.coalesce(F.regexp_count(text, F.lit(WORD_PATTERN)), F.lit(0)).cast(
        "bigint"
    )


def document_key() -> Column:
    """Return ``doc_id`` or, if null, a text-hash surrogate key that sorts after typical ids."""
    surrogate_key = F.shiftrightunsigned(F.xxhash64("text"), 2) + _MIN_SURROGATE_ID
    return F.coalesce(F.col("doc_id").cast("bigint"), surrogate_key)


def shingles(words: Sequence, length: int) -> Iterator[tuple]:
    """Return all shingles (n-grams) of ``length`` consecutive words, in order."""
    return zip(*(words[offset:] for offset in range(length)))


def decode_utf8(text: bytes) -> str:
    """Decode ``text`` as UTF-8, replacing invalid bytes with U+FFFD."""
    return text.decode(errors="replace")


def map_texts(
    text: Column, mapper_factory: Callable[[], Callable[[bytes], Any]], return_type: str
) -> Column:
    """Map a function over each text's UTF-8 bytes in Arrow batches, treating null as empty.

    Each task calls ``mapper_factory`` once to create the function. ``return_type`` is the SQL type
    of its results, as a DDL string.
    """
    spark_type = DataType.fromDDL(return_type)
    arrow_type = to_arrow_type(spark_type)

    def map_batches(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        mapper = mapper_factory()
        for batch in batches:
            yield pa.array(
                [mapper(value.as_py() or b"") for value in batch], arrow_type
            )

    return F.arrow_udf(map_batches, spark_type)(text.cast("binary"))


def with_struct_fields(df: DataFrame, struct: Column) -> DataFrame:
    """Expand an expensive ``struct`` into columns, evaluating it once regardless of downstream use."""
    fields = F.inline(F.array(struct))
    added_cols = {name.lower() for name in df.select(fields).columns}
    passthrough_cols = [
        f"`{name.replace('`', '``')}`"
        for name in df.columns
        if name.lower() not in added_cols
    ]
    return df.select(*passthrough_cols, fields)

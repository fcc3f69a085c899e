"""Small test corpora. All texts, addresses and numbers are synthetic."""

import random
from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

DOCUMENT_SCHEMA = (
    "doc_id bigint, text string, lang string, source string, n_chars bigint"
)

# Syllables for three synthetic languages.
SYLLABLES = {
    "aa": "ka ro mi ta ne su yo ki na mo".split(),
    "bb": "str und ich gel berg ach ten wal pf heim".split(),
    "cc": "éau qui oul lé vou ère jam eux çon ail".split(),
}
# Column names that collide with the operators' own columns.
CONFLICTING_COLUMN_NAMES = (
    "row key group whole rate copies size target count identity fingerprint component_id variant "
    "marks score accepted pii kept distance vector cohorts n_words licenses title length start "
    "copy code scale shard rank _pieces _left_salt Draw odd.name"
).split()


def generate_text(seed: object, words: int = 120, lang: str = "aa") -> str:
    """Generate deterministic text from synthetic words, with a few sentences per line."""
    rng, parts = random.Random(str(seed)), []
    for position in range(words):
        word = "".join(rng.choices(SYLLABLES[lang], k=rng.randint(1, 4)))
        starts_sentence = not parts or parts[-1].rstrip().endswith(".")
        separator = (
            "."
            if position == words - 1
            else rng.choices([" ", ". ", ".\n"], [27, 2, 1])[0]
        )
        parts.append((word.capitalize() if starts_sentence else word) + separator)
    return "".join(parts)


def documents(spark: SparkSession, rows: Iterable[str | None | tuple]) -> DataFrame:
    """Create a DataFrame from texts (numbered from 0) or (doc_id, text, lang, source) tuples."""
    rows_with_ids = (
        row if isinstance(row, tuple) else (doc_id, row)
        for doc_id, row in enumerate(rows)
    )
    rows_with_defaults = (
        (*row, *("aa", "web")[len(row) - 2 :]) for row in rows_with_ids
    )
    return spark.createDataFrame(
        [(*row, len(row[1] or "")) for row in rows_with_defaults], DOCUMENT_SCHEMA
    )


def make_edge_case_rows() -> list[tuple]:
    """Return rows with nulls in each column, empty and very long texts, and duplicate IDs and rows."""
    return [
        (1, generate_text(1), "aa", "web"),
        (1, generate_text(1), "aa", "web"),
        (2, generate_text(2), None, "web"),
        (2, generate_text(3), "aa", None),
        (None, generate_text(4), "aa", "web"),
        (None, None, None, None),
        (5, None, "aa", "web"),
        (6, "", "aa", "news"),
        (7, " \t\r\n\x0b\x0c", "aa", "news"),
        (8, generate_text(8, words=60_000), "aa", "news"),
        (9, "x" * 300_000, "aa", "news"),
        (10, "Ünï\u00a0CODE\u2003stays 𝔸 one\x1fword", "aa", "news"),
    ]


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    """Add columns with conflicting names and a map type, which cannot be hashed or sorted."""
    map_col = F.create_map(F.lit("mine"), F.lit(1))
    return df.select("*", *(map_col.alias(name) for name in CONFLICTING_COLUMN_NAMES))

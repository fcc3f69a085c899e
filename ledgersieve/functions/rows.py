"""Row fingerprinting and DataFrame union helpers."""

from collections.abc import Iterable, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

FINGERPRINT_COLUMNS = ("_fingerprint_high", "_fingerprint_low")


def fingerprint(columns: Sequence[str]) -> list[Column]:
    """Compute a 128-bit hash identifying a row that has no key, as the two ``FINGERPRINT_COLUMNS``.

    The probability of any collision among a trillion distinct rows is about one in 10^15.
    """
    # xxhash64 skips nulls, so also hash a null indicator for each column.
    hash_args = ", ".join(f"`{name}`, `{name}` IS NULL" for name in columns)
    return [
        F.expr(f"xxhash64('{hash_col}', {hash_args}) AS {hash_col}")
        for hash_col in FINGERPRINT_COLUMNS
    ]


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with null."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)

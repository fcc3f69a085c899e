"""Tests for the pipeline from raw documents to batches. The email address is synthetic."""

from collections import Counter

import numpy as np
import pytest

import corpus_pipeline
from ledgersieve.llm.tokens import Vocabulary
from ledgersieve.session import checkpoint_to_parquet
from tests.llm.corpus import (
    documents,
    make_edge_case_rows,
    generate_text,
    with_conflicting_columns,
)

STAGES = dict(corpus_pipeline.STAGES)


def test_pipeline_applies_every_stage(spark, tmp_path):
    rows = [
        (n, generate_text(n, 60, ("aa", "bb")[n % 2]), ("aa", "bb")[n % 2], "a")
        for n in range(150)
    ]
    rows += [(n, generate_text(n, 60), "aa", "b") for n in range(150, 200)]
    rows += [
        (200, "1234 5678", "aa", "b"),
        (201, generate_text(150, 60).upper(), "aa", "b"),
        (202, f"{generate_text(202, 60)} kim@example.org", "aa", "b"),
    ]
    documents(spark, rows).write.parquet(f"{tmp_path}/documents.parquet")
    packed = corpus_pipeline.run(spark, str(tmp_path)).collect()

    doc_counts = Counter(row.doc_id for row in packed)
    assert doc_counts[200] == doc_counts[201] == 0
    assert {doc_counts[n] for n in range(150)} == {0, 1}
    assert {doc_counts[n] for n in range(150, 200)} == {2, 3}
    vocabulary = Vocabulary.load()
    redacted = next(row for row in packed if row.doc_id == 202)
    tokens = np.frombuffer(redacted.token_ids, vocabulary.dtype)[:-1].tolist()
    assert vocabulary.encoding().decode(tokens) == f"{generate_text(202, 60)} [EMAIL]"


@pytest.mark.parametrize("name", STAGES)
@pytest.mark.parametrize("rows", [[], make_edge_case_rows()], ids=["empty", "odd"])
def test_stage_handles_edge_cases_and_preserves_schema(spark, name, rows):
    docs = checkpoint_to_parquet(with_conflicting_columns(documents(spark, rows)))
    result = checkpoint_to_parquet(STAGES[name](spark, docs, "unused"))
    assert result.isEmpty() == (not rows)
    assert name == "packing" or result.dtypes == docs.dtypes

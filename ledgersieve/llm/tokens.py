"""Tokenize documents into token id sequences using a published byte-level BPE vocabulary."""

import base64
import os
import re
from collections import Counter
from collections.abc import Iterable, Iterator
from functools import partial
from pathlib import Path
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgersieve.llm.documents import decode_utf8

DEFAULT_RANK_FILE = "byte_bpe_50k.tiktoken"
# Pre-tokenization pattern applied before BPE merges. The alternatives without lookahead are
# grouped so that they are matched in one step.
SPLIT_PATTERN = (
    r"(?:'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+)|\s+(?!\S)|\s+"
)

# The encoder cannot handle very long unbroken runs, so text is encoded in segments. Segments end on
# a token boundary unless none is found within 8,192 characters.
_SEGMENT = re.compile(r".{1,8192}(?= \S|\Z)|.{8192}", re.DOTALL)
_DOCUMENT_BATCH_SIZE = 512
_SEQUENCES_SCHEMA = "doc_id bigint, copy int, start int, length int, token_ids binary"


class Vocabulary(NamedTuple):
    """Token-to-id mapping. The id after the highest rank is the end-of-text token."""

    ranks: dict[bytes, int]

    @classmethod
    def load(cls, path: str | Path | None = None) -> "Vocabulary":
        """Load a rank file, defaulting to ``DEFAULT_RANK_FILE`` in ``$TOKENIZER_DIR``."""
        if path is None and "TOKENIZER_DIR" not in os.environ:
            raise ValueError("name a rank file, or set TOKENIZER_DIR")
        content = Path(
            path or Path(os.environ["TOKENIZER_DIR"], DEFAULT_RANK_FILE)
        ).read_bytes()
        pairs = map(bytes.split, content.splitlines())
        return cls({base64.b64decode(token): int(rank) for token, rank in pairs})

    @property
    def end_of_text(self) -> int:
        """The token id appended to each document, also used for batch padding."""
        return max(self.ranks.values()) + 1

    @property
    def dtype(self) -> np.dtype:
        """The storage dtype for token ids: little-endian uint16 if they fit, otherwise uint32."""
        return np.dtype("<u2" if self.end_of_text < 2**16 else "<u4")

    def encoding(self) -> tiktoken.Encoding:
        """Build the tiktoken encoding.

        With no special token registered, tiktoken would check for one at every position.
        """
        special_tokens = {"<|endoftext|>": self.end_of_text}
        return tiktoken.Encoding(
            "corpus",
            pat_str=SPLIT_PATTERN,
            mergeable_ranks=self.ranks,
            special_tokens=special_tokens,
        )


def tokenize(docs: DataFrame, vocabulary: Vocabulary, max_length: int) -> DataFrame:
    """Tokenize each text, append end-of-text and split into sequences of up to ``max_length``.

    Each sequence has a ``doc_id``, a ``start`` token offset within the document, a ``length`` and
    ``token_ids``. Null or empty text yields only the end-of-text token, and input text never
    encodes to that token. Duplicate rows are kept; ``copy`` numbers those read together so that
    they can be distributed separately.
    """
    texts = docs.select(F.col("doc_id").cast("bigint"), F.col("text").cast("binary"))
    tokenize_partition = partial(
        _tokenize_batches, vocabulary=vocabulary, max_length=max_length
    )
    return texts.mapInArrow(tokenize_partition, _SEQUENCES_SCHEMA)


def _tokenize_batches(
    batches: Iterable[pa.RecordBatch], vocabulary: Vocabulary, max_length: int
) -> Iterator[pa.RecordBatch]:
    encode = partial(vocabulary.encoding().encode_to_numpy, disallowed_special=())
    dtype = vocabulary.dtype
    eot_token = np.array([vocabulary.end_of_text], np.uint32)
    int_fields = dict.fromkeys(("copy", "start", "length"), pa.int32())
    row_type = pa.struct({"doc_id": pa.int64(), **int_fields, "token_ids": pa.binary()})
    doc_id = last_text = tokens = None
    copy_counts = Counter()
    for batch in batches:
        # Carry over only the last id's count, since its duplicates may continue into this batch.
        copy_counts = Counter({doc_id: copy_counts[doc_id]})
        for offset in range(0, len(batch), _DOCUMENT_BATCH_SIZE):
            rows = []
            for doc_id, text in zip(
                *batch.slice(offset, _DOCUMENT_BATCH_SIZE).to_pydict().values()
            ):
                if tokens is None or text != last_text:
                    segments = map(encode, _SEGMENT.findall(decode_utf8(text or b"")))
                    last_text = text
                    tokens = np.concatenate([*segments, eot_token]).astype(dtype)
                for start in range(0, len(tokens), max_length):
                    chunk = tokens[start : start + max_length]
                    rows.append(
                        (
                            doc_id,
                            copy_counts[doc_id],
                            start,
                            len(chunk),
                            chunk.tobytes(),
                        )
                    )
                copy_counts[doc_id] += 1
            yield pa.RecordBatch.from_struct_array(pa.array(rows, row_type))

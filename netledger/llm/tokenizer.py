"""Count tokens in text using a byte-level BPE vocabulary."""

import base64
import hashlib
import os
import re
from collections.abc import Iterator
from functools import lru_cache
from pathlib import Path
from typing import NamedTuple

import pyarrow as pa
import tiktoken
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

DEFAULT_VOCABULARY = "byte_bpe_50k.tiktoken"
# Pre-tokenization pattern that byte-level vocabularies apply before BPE merges.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)

# The pre-tokenizer's stack overflows on runs of about a million same-class characters, so long texts are chunked.
# A chunk ends before a single space, which is always a token boundary, or failing that after 200,000 characters.
_TEXT_CHUNK = re.compile(r".{1,200000}\Z|.{0,200000}\S(?= \S)|.{1,200000}", re.DOTALL)


class Tokenizer(NamedTuple):
    """A tokenizer whose vocabulary file content is serialised with tasks. ``version`` changes with that content."""

    version: str
    ranks: bytes
    pattern: str = SPLIT_PATTERN

    @classmethod
    def from_file(
        cls, path: str | None = None, pattern: str = SPLIT_PATTERN
    ) -> "Tokenizer":
        """Load a BPE ranks file, by default ``$TOKENIZER_DIR/byte_bpe_50k.tiktoken``."""
        file = Path(
            path or os.path.join(os.environ["TOKENIZER_DIR"], DEFAULT_VOCABULARY)
        )
        ranks = file.read_bytes()
        return cls(
            f"{file.stem}@{hashlib.sha256(ranks + pattern.encode()).hexdigest()[:12]}",
            ranks,
            pattern,
        )

    @lru_cache(maxsize=2)
    def encoding(self) -> tiktoken.Encoding:
        """Return the tiktoken encoding, built once per worker and cached across tasks."""
        entries = (line.split() for line in self.ranks.splitlines() if line.strip())
        ranks = {base64.b64decode(token): int(rank) for token, rank in entries}
        return tiktoken.Encoding(
            self.version, pat_str=self.pattern, mergeable_ranks=ranks, special_tokens={}
        )

    def count(self, text: Column) -> Column:
        """Count the tokens in the full text, returning 0 for null. Special tokens are encoded as ordinary text."""

        def count_batch_tokens(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
            encode = self.encoding().encode_ordinary
            for texts in batches:
                chunked_texts = (
                    _TEXT_CHUNK.findall(text.as_py() or "") for text in texts
                )
                yield pa.array(
                    [
                        sum(len(encode(chunk)) for chunk in chunks)
                        for chunks in chunked_texts
                    ],
                    pa.int64(),
                )

        return F.arrow_udf(count_batch_tokens, "long")(text)


def count_tokens(documents: DataFrame, tokenizer: Tokenizer) -> DataFrame:
    """Return each row's ``doc_id``, ``source``, ``lang``, ``tokenizer`` version and ``n_tokens`` as ledger input."""
    n_tokens = tokenizer.count(F.col("text")).alias("n_tokens")
    return documents.select(
        "doc_id",
        "source",
        "lang",
        F.lit(tokenizer.version).alias("tokenizer"),
        n_tokens,
    )

"""Tokenization with a published byte-level BPE vocabulary."""

from __future__ import annotations

import base64
import os
import re
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from pathlib import Path

import pyarrow as pa
import tiktoken
from pyspark.sql import Column, SparkSession
from pyspark.sql.functions import arrow_udf
from pyspark.sql.pandas.types import from_arrow_type

from tillhouse.llm.words import to_valid_utf8

DEFAULT_VOCABULARY = "byte_bpe_50k.tiktoken"

# Pre-tokenization pattern for the default vocabulary, applied before BPE merges.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)

# BPE is quadratic in word length, so long whitespace or non-whitespace runs are split at this character interval.
MAX_RUN_LENGTH = 4096
_LONG_RUN_PATTERN = re.compile(rf"\S{{{MAX_RUN_LENGTH}}}|\s{{{MAX_RUN_LENGTH}}}")


@dataclass(frozen=True)
class Tokenizer:
    """A tokenizer backed by a tiktoken rank file, loaded from `TOKENIZER_DIR` by default.

    The file has a fixed size, so it is read on the driver and broadcast. An end-of-text token (the first id after the
    ranks) is appended to every text, so null or empty text yields one token. Input is never parsed for special tokens.
    """

    path: str | None = None
    pattern: str = SPLIT_PATTERN

    def ids(self, text: Column | str) -> Column:
        return self._mapped(text, lambda ids: ids, pa.list_(pa.int32()))

    def count(self, text: Column | str) -> Column:
        return self._mapped(text, len, pa.int64())

    def _mapped(
        self, text: Column | str, postprocess: Callable, return_type: pa.DataType
    ) -> Column:
        path = Path(self.path or Path(os.environ["TOKENIZER_DIR"], DEFAULT_VOCABULARY))
        vocabulary = SparkSession.active().sparkContext.broadcast(path.read_bytes())
        pattern = self.pattern

        @arrow_udf(from_arrow_type(return_type))
        def tokenize(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
            lines = map(bytes.split, vocabulary.value.splitlines())
            ranks = {base64.b64decode(token): int(rank) for token, rank in lines}
            encoding = tiktoken.Encoding(
                "vocabulary", pat_str=pattern, mergeable_ranks=ranks, special_tokens={}
            )
            end_of_text = [len(ranks)]
            for texts in batches:
                results = (
                    postprocess(_encode_text(value.as_py(), encoding) + end_of_text)
                    for value in texts
                )
                yield pa.array(results, return_type, size=len(texts))

        # Mark the UDF nondeterministic so filter pushdown cannot duplicate the call and tokenize twice.
        return tokenize.asNondeterministic()(to_valid_utf8(text))


def _encode_text(text: str, encoding: tiktoken.Encoding) -> list[int]:
    split_points = [
        pos
        for pos in range(MAX_RUN_LENGTH, len(text), MAX_RUN_LENGTH)
        if _LONG_RUN_PATTERN.match(text, pos - MAX_RUN_LENGTH)
    ]
    ids: list[int] = []
    for start, end in zip([0, *split_points], [*split_points, len(text)]):
        ids += encoding.encode_ordinary(text[start:end])
    return ids

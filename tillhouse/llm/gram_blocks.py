"""Losslessly encode word n-grams as compact binary blocks.

Each n-gram is a column in a matrix of 64-bit values: the language, a tag, and the word hashes in reverse order,
starting with the predicted word. Hashes don't compress, so frequent words are dictionary-encoded as their 16-bit rank
within their language. Any other word gets the escape code 0 and its full hash is stored. The contents of the codebook
only affect block size.
"""

from __future__ import annotations

import io
from dataclasses import dataclass
from functools import cached_property

import numpy as np
import pyarrow as pa

LANG, TAG, WORD = range(3)

MAX_CODEBOOK_WORDS = 1 << 18
SLOT_BITS = 21


@dataclass(frozen=True)
class Codebook:
    """Dictionary of the frequent `words` of all `langs`. A code is an offset from the language's entry in `starts`."""

    langs: np.ndarray
    starts: np.ndarray
    words: np.ndarray

    @classmethod
    def of(cls, word_counts: pa.Table) -> Codebook:
        """Build a codebook from rows of `lang`, word `key` and `count`, in any order."""
        word_counts = word_counts.sort_by(
            [("count", "descending"), ("key", "ascending")]
        )
        langs, words = (
            word_counts[name].to_numpy().view(np.uint64) for name in ("lang", "key")
        )
        lang_order = np.argsort(langs, kind="stable")
        langs, starts = np.unique(langs[lang_order], return_index=True)
        return cls(
            langs, np.append(starts, len(words)), np.insert(words[lang_order], 0, 0)
        )

    def pack(self, ngrams: np.ndarray) -> bytes:
        """Encode a block: raw out-of-vocabulary hashes and the codes' low bytes, followed by the rest, compressed."""
        words = ngrams[WORD:]
        codes = self._codes.take(_hash_slots(words ^ ngrams[LANG]))
        codes *= self._decoded(ngrams[LANG], codes) == words
        oov_hashes = words.take(np.flatnonzero(codes == 0))
        headers = np.stack([ngrams[LANG], np.diff(ngrams[TAG], prepend=np.uint64(0))])
        frames = (
            pa.compress(array.tobytes(), "zstd")
            for array in (headers, (codes >> 8).astype(np.uint8))
        )
        return b"".join(
            [
                len(oov_hashes).to_bytes(8),
                oov_hashes.tobytes(),
                codes.astype(np.uint8).tobytes(),
                *frames,
            ]
        )

    def unpack(self, block: bytes, ngrams: np.ndarray) -> None:
        """Decode `block` into `ngrams`, which must have the same shape as the matrix that was packed."""
        headers = ngrams[:WORD]
        words = ngrams[WORD:]
        stream = io.BytesIO(block)
        oov_hashes = np.frombuffer(
            stream.read(8 * int.from_bytes(stream.read(8))), np.uint64
        )
        low_bytes = np.frombuffer(stream.read(words.size), np.uint8)
        decompressed = pa.decompress(stream.read(), headers.nbytes + words.size, "zstd")
        langs, tag_deltas = np.frombuffer(
            decompressed, np.uint64, headers.size
        ).reshape(headers.shape)
        codes = (
            np.frombuffer(decompressed, np.uint8, offset=headers.nbytes).astype(
                np.uint16
            )
            << 8
            | low_bytes
        )
        decoded = self._decoded(langs, codes.reshape(words.shape))
        decoded.put(np.flatnonzero(codes == 0), oov_hashes)
        ngrams[LANG], ngrams[TAG], words[:] = langs, tag_deltas.cumsum(), decoded

    @cached_property
    def _codes(self) -> np.ndarray:
        """Lookup table from hash slot to candidate code. On a collision, the slot holds the smallest code."""
        sizes = np.diff(self.starts)
        ranks = np.arange(1, len(self.words)) - self.starts[:-1].repeat(sizes)
        codes = np.full(1 << SLOT_BITS, 0xFFFF, np.uint16)
        np.minimum.at(
            codes,
            _hash_slots(self.words[1:] ^ self.langs.repeat(sizes)),
            ranks.clip(0, 0xFFFF).astype(np.uint16),
        )
        return codes

    def _decoded(self, langs: np.ndarray, codes: np.ndarray) -> np.ndarray:
        return self.words.take(
            self.starts.take(self.langs.searchsorted(langs)) + codes, mode="clip"
        )


def _hash_slots(keys: np.ndarray) -> np.ndarray:
    return (keys >> 64 - SLOT_BITS).view(np.int64)

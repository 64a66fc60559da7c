"""Partition word n-grams into balanced shards, co-locating n-grams that share a context.

An n-gram is partitioned by the last word of its context. If that word is too frequent for one shard, it is a *hot*
context and the last two words are used instead, and so on. A shard therefore sees every occurrence of its contexts,
except the hot ones.

N-grams are the columns of a matrix, as described in `gram_blocks`. They are shuffled in blocks rather than row by row.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass
from functools import cached_property
from itertools import groupby, pairwise
from operator import itemgetter

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import desc, xxhash64

from tillhouse.llm.gram_blocks import MAX_CODEBOOK_WORDS, LANG, TAG, WORD, Codebook
from tillhouse.llm.words import null_to_empty

# The boundary markers contain a space, so they can never occur as words in a text.
START, END = map(xxhash.xxh3_64_intdigest, (b"<text start>", b"<text end>"))

CHUNK_BYTES = 1 << 18
CHUNK_GRAMS = 1 << 17
STREAMED_GRAMS = 1 << 15
MAX_COUNTED_WORDS = 1 << 20


def tag_texts(docs_df: DataFrame, tag: Column) -> DataFrame:
    """Select each document's hashed `lang` and binary `text`, with an integer tag to propagate to its n-grams."""
    text = null_to_empty("text").cast("binary")
    return docs_df.select(
        xxhash64("lang").alias("lang"),
        tag.cast("long").alias("tag"),
        text.alias("text"),
    )


def estimate_frequencies(
    texts_df: DataFrame, order: int, words_per_shard: int
) -> DataFrame:
    """Estimate counts of contexts (by `size`) and words (null `size`). These affect only the layout, never results."""
    stride = math.ceil(words_per_shard / 256)

    def to_record_batch(
        langs: np.ndarray, keys: np.ndarray, size: int | None, counts: np.ndarray
    ) -> pa.RecordBatch:
        columns = [
            langs.view(np.int64),
            keys.view(np.int64),
            pa.repeat(pa.scalar(size, pa.int64()), len(keys)),
            counts,
        ]
        return pa.record_batch(columns, ["lang", "key", "size", "count"])

    def sample_contexts(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[tuple[np.ndarray, ...]]:
        for langs, _, words, is_ngram in _windows(batches, order):
            sampled = np.flatnonzero(
                is_ngram
                & (np.random.default_rng(len(langs)).random(len(langs)) * stride < 1)
            )
            yield langs, langs ^ words[0], np.stack(
                compute_context_keys(langs[sampled], words[:, sampled])
            )

    def compute_partial_counts(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for chunk in _chunk_by_size(
            sample_contexts(batches), lambda sample: len(sample[0]), MAX_COUNTED_WORDS
        ):
            langs, words, contexts = map(np.hstack, zip(*chunk))
            chunk.clear()
            for size, keys in enumerate(contexts):
                yield to_record_batch(
                    contexts[0], keys, size, np.full(len(keys), stride)
                )
            group_ids, unique_indices = factorize_keys(words)
            counts = np.bincount(group_ids)
            repeated = unique_indices[counts > 1]
            yield to_record_batch(
                langs[repeated],
                langs[repeated] ^ words[repeated],
                None,
                counts[counts > 1],
            )

    partial_counts_df = texts_df.mapInArrow(
        compute_partial_counts, "lang long, key long, size long, count long"
    )
    return partial_counts_df.groupBy("lang", "key", "size").agg(
        F.sum("count").alias("count")
    )


def select_frequent_words(counts_df: DataFrame) -> DataFrame:
    """Select the most frequent words from the output of `estimate_frequencies`, for building a `Codebook`."""
    return (
        counts_df.filter("size IS NULL")
        .orderBy(desc("count"), "key", "lang")
        .limit(MAX_CODEBOOK_WORDS)
        .drop("size")
    )


def broadcast_codebook(vocab_df: DataFrame) -> Broadcast[Codebook]:
    """Build a codebook from the output of `select_frequent_words` and broadcast it once.

    If it were captured in closures instead, every pass would leave a copy on each executor's disk.
    """
    return vocab_df.sparkSession.sparkContext.broadcast(
        Codebook.of(vocab_df.select("lang", "key", "count").toArrow())
    )


@dataclass(frozen=True)
class Sharding:
    """Assigns each n-gram of `order` words to one of `shards` shards. `crowded` holds the keys of the hot contexts."""

    order: int
    shards: int
    crowded: pd.Index
    codebook: Broadcast[Codebook]

    @classmethod
    def balanced(
        cls,
        counts_df: DataFrame,
        vocab_df: DataFrame,
        order: int,
        words_per_shard: int,
        min_shards: int,
    ) -> Sharding:
        """Plan shards of about `words_per_shard` words each.

        As in range partitioning, sizes are estimated from a sample; see `estimate_frequencies`.
        """
        context_counts = (
            counts_df.filter(f"size = 0 OR size > 0 AND count > {words_per_shard}")
            .select("key", "size", "count")
            .toArrow()
        )
        keys, sizes, counts = (column.to_numpy() for column in context_counts.columns)
        num_shards = max(
            min_shards, math.ceil(counts[sizes == 0].sum() / words_per_shard)
        )
        return cls(
            order,
            num_shards,
            pd.Index(keys[sizes > 0].view(np.uint64)),
            broadcast_codebook(vocab_df),
        )

    def place(
        self, langs: np.ndarray, words: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return each n-gram's shard id and depth, which is the number of words in its longest hot context."""
        keys = langs.copy()
        depths = np.zeros(len(langs), np.int16)
        active = slice(None)
        for depth in range(1, self.order):
            keys[active] = contexts = _splitmix64(keys[active] ^ words[depth][active])
            low_bits = (contexts & len(self._crowded_endings) - 1).view(np.int64)
            candidates = np.flatnonzero(self._crowded_endings.take(low_bits))
            hot_indices = (
                candidates[self.crowded.get_indexer(contexts[candidates]) >= 0]
                if len(candidates)
                else candidates
            )
            active = hot_indices if depth == 1 else active[hot_indices]
            depths[active] = depth
        keys[active] ^= words[0][active]
        return (keys >> 32) * self.shards >> 32, depths

    def blocks(
        self,
        texts_df: DataFrame,
        range_index: int,
        num_ranges: int,
        *,
        add_tags: bool = False,
    ) -> DataFrame:
        """Pack the n-grams in one of `num_ranges` shard ranges into rows of a `shard` and a `block` of `size` n-grams.

        With `add_tags`, identical n-grams are combined map-side by summing their tags.
        """
        start_shard, end_shard = (
            self.shards * bound // num_ranges
            for bound in (range_index, range_index + 1)
        )
        shard_dtype = np.min_scalar_type(end_shard)

        def iter_ngrams_in_range(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[np.ndarray]:
            for langs, tags, words, is_ngram in _windows(batches, self.order):
                shard_ids, _ = self.place(langs, words)
                indices = np.flatnonzero(
                    is_ngram & (start_shard <= shard_ids) & (shard_ids < end_shard)
                )
                indices = indices[
                    np.argsort(shard_ids[indices].astype(shard_dtype), kind="stable")
                ]
                yield np.stack(
                    [row[indices] for row in (langs, tags, *words, shard_ids)]
                )

        def pack_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for chunk in _chunk_by_size(
                iter_ngrams_in_range(batches),
                lambda ngrams: ngrams.shape[1],
                CHUNK_GRAMS,
            ):
                ngrams = (
                    _aggregate_gram_counts(np.hstack(chunk), self.order)
                    if add_tags
                    else np.hstack(chunk)
                )
                ngrams = ngrams.take(
                    np.argsort(ngrams[-1].astype(shard_dtype), kind="stable"), axis=1
                )
                shard_ids, sizes = np.unique(
                    ngrams[-1].view(np.int64), return_counts=True
                )
                spans = pairwise([0, *sizes.cumsum()])
                blocks = [
                    self.codebook.value.pack(ngrams[:-1, start:stop])
                    for start, stop in spans
                ]
                yield pa.record_batch(
                    {
                        "shard": shard_ids,
                        "size": sizes,
                        "block": pa.array(blocks, pa.binary()),
                    }
                )

        return texts_df.mapInArrow(pack_blocks, "shard long, size long, block binary")

    def map_shards(
        self,
        buffered_df: DataFrame,
        streamed_df: DataFrame | None,
        func: Callable,
        schema: str,
    ) -> DataFrame:
        """Group blocks by shard, apply `func` to each shard, and return the Arrow batches it yields as a DataFrame.

        `func` receives all of the shard's n-grams from `buffered_df` at once, and an iterator over chunks of its
        n-grams from `streamed_df`, which can be arbitrarily large.
        """

        def process_partition(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for _, blocks in groupby(_iter_rows(batches), itemgetter(0)):
                sides = groupby(blocks, itemgetter(1))
                is_streamed, side = next(sides)
                ngrams = self._unpacked(() if is_streamed else side)
                if not is_streamed:
                    _, side = next(sides, (True, ()))
                yield from func(
                    ngrams,
                    map(
                        self._unpacked,
                        _chunk_by_size(side, itemgetter(2), STREAMED_GRAMS),
                    ),
                )
                del ngrams

        blocks_df = buffered_df.selectExpr(
            "shard", "false AS is_streamed", "size", "block"
        )
        if streamed_df is not None:
            blocks_df = blocks_df.union(
                streamed_df.selectExpr("shard", "true", "size", "block")
            )
        return (
            blocks_df.repartition("shard")
            .sortWithinPartitions("shard", "is_streamed")
            .mapInArrow(process_partition, schema)
        )

    @cached_property
    def _crowded_endings(self) -> np.ndarray:
        """Bitmap over the low bits of the hot context keys, which lets most n-grams skip the exact lookup."""
        bitmap = np.zeros(128 << len(self.crowded).bit_length(), bool)
        bitmap[self.crowded.to_numpy() & len(bitmap) - 1] = True
        return bitmap

    def _unpacked(self, blocks: Iterable[tuple]) -> np.ndarray:
        blocks = list(blocks)
        offsets = np.cumsum([0, *(size for _, _, size, _ in blocks)])
        ngrams = np.empty((WORD + self.order, offsets[-1]), np.uint64)
        for (*_, block), (start, stop) in zip(blocks, pairwise(offsets)):
            self.codebook.value.unpack(block, ngrams[:, start:stop])
        return ngrams


def factorize_keys(keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return a group id for each key and the index of one occurrence of each distinct key."""
    group_ids, unique_keys = pd.factorize(keys)
    unique_indices = np.empty(len(unique_keys), np.int64)
    unique_indices[group_ids] = np.arange(len(group_ids))
    return group_ids, unique_indices


def compute_context_keys(langs: np.ndarray, words: np.ndarray) -> list[np.ndarray]:
    """Return the context keys for each context length from zero up. An n-gram's key is its context key XOR its word."""
    keys = [langs]
    for word in words[1:]:
        keys.append(_splitmix64(keys[-1] ^ word))
    return keys


def _splitmix64(values: np.ndarray) -> np.ndarray:
    """Apply the bijective SplitMix64 finalizer in place."""
    for shift, factor in ((30, 0xBF58476D1CE4E5B9), (27, 0x94D049BB133111EB)):
        values ^= values >> shift
        values *= np.uint64(factor)
    values ^= values >> 31
    return values


def _hash_words(text: pa.Buffer) -> tuple[np.ndarray, np.ndarray]:
    """Return the start offset and hash of each word. Hashing is vectorized across words, eight bytes at a time."""
    text = b"".join([b" ", text, b" " * 8])
    chars = np.frombuffer(text, np.uint8)
    lanes = np.ndarray(len(text) - 8, "<u8", text, 1, (1,))
    is_space = (chars == 32) | (chars - 9 <= 4)
    boundaries = np.flatnonzero(is_space[1:] != is_space[:-1])
    starts = boundaries[::2].copy()
    lengths = boundaries[1::2] - boundaries[::2]

    def read_lanes(offsets: np.ndarray, num_bytes: np.ndarray) -> np.ndarray:
        return lanes[offsets] << np.maximum(64 - (num_bytes << 3), 0).view(np.uint64)

    seeds = lengths.view(np.uint64) * np.uint64(0x9E3779B97F4A7C15)
    hashes, pending = _splitmix64(seeds ^ read_lanes(starts, lengths)), np.flatnonzero(
        lengths > 8
    )
    for offset in (8, 16, 24):
        remaining = lengths[pending] - offset
        hashes[pending] = _splitmix64(
            hashes[pending] ^ read_lanes(starts[pending] + offset, remaining)
        )
        pending = pending[remaining > 8]
    long_words = (
        text[start:stop]
        for start, stop in (boundaries.reshape(-1, 2)[pending] + 1).tolist()
    )
    hashes[pending] = np.fromiter(
        map(xxhash.xxh3_64_intdigest, long_words), np.uint64, len(pending)
    )
    return starts, hashes


def _windows(
    batches: Iterable[pa.RecordBatch], order: int
) -> Iterator[tuple[np.ndarray, ...]]:
    """Yield each chunk's sliding windows of `order` words: languages, tags, words and a mask of those within a text."""
    for chunk in _slice_batches(batches, 2 * order):
        langs, tags, texts = chunk.columns
        # The dots are placeholders for the START and END markers.
        texts = pc.binary_join_element_wise(
            b". " * (order - 1), texts.cast(pa.binary()), b" . ", b""
        )
        offsets = np.append(0, pc.binary_length(texts)).cumsum()
        starts, hashes = _hash_words(texts.buffers()[2][: offsets[-1]])
        boundaries = np.searchsorted(starts, offsets)
        pad_indices = np.add.outer(boundaries[:-1], np.arange(order - 1))
        is_ngram = np.ones(len(hashes), bool)
        hashes[pad_indices], hashes[boundaries[1:] - 1], is_ngram[pad_indices] = (
            START,
            END,
            False,
        )
        langs, tags = (
            column.to_numpy().view(np.uint64).repeat(np.diff(boundaries))
            for column in (langs, tags)
        )
        words = np.lib.stride_tricks.sliding_window_view(hashes, order).T[::-1]
        yield langs[order - 1 :], tags[order - 1 :], words, is_ngram[order - 1 :]


def _slice_batches(
    batches: Iterable[pa.RecordBatch], row_overhead_bytes: int
) -> Iterator[pa.RecordBatch]:
    """Split batches into slices of about `CHUNK_BYTES` of text, counting an extra `row_overhead_bytes` per row."""
    for batch in batches:
        end_offsets = (
            pc.binary_length(batch["text"]).to_numpy() + row_overhead_bytes
        ).cumsum()
        slice_starts = np.flatnonzero(np.diff(end_offsets // CHUNK_BYTES, prepend=-1))
        yield from (
            batch[start:stop] for start, stop in pairwise([*slice_starts, len(batch)])
        )


def _aggregate_gram_counts(ngrams: np.ndarray, order: int) -> np.ndarray:
    group_ids, unique_indices = factorize_keys(
        compute_context_keys(ngrams[LANG], ngrams[WORD : WORD + order])[-1]
        ^ ngrams[WORD]
    )
    unique_ngrams = ngrams.take(unique_indices, axis=1)
    unique_ngrams[TAG] = np.bincount(group_ids, ngrams[TAG])
    return unique_ngrams


def _iter_rows(batches: Iterable[pa.RecordBatch]) -> Iterator[tuple]:
    for batch in batches:
        for start in range(0, len(batch), 64):
            yield from zip(
                *(column.to_pylist() for column in batch.slice(start, 64).columns)
            )


def _chunk_by_size(
    items: Iterable, get_size: Callable, target_size: int
) -> Iterator[list]:
    chunk, size = [], 0
    for item in items:
        chunk.append(item)
        size += get_size(item)
        if size >= target_size:
            yield chunk
            chunk, size = [], 0
    if size:
        yield chunk

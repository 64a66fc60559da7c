import numpy as np
import pyarrow as pa
import pytest

from tillhouse.llm.gram_blocks import Codebook

# Synthetic hashes, enough to exceed the per-language codebook capacity.
HASHES = np.append(
    np.array([0, 2**64 - 1], np.uint64),
    np.random.default_rng(0).integers(0, 2**64, 70_000, np.uint64),
)


def codebook(langs, word_hashes):
    langs, keys = np.repeat(np.array(langs, np.int64), len(word_hashes)), np.tile(
        word_hashes.view(np.int64), len(langs)
    )
    return Codebook.of(pa.table({"lang": langs, "key": keys, "count": keys % 5 + 2}))


def generate_ngrams(langs, tags, word_hashes):
    rng = np.random.default_rng(1)
    return np.vstack(
        [
            rng.choice(langs, len(tags)).view(np.uint64),
            tags,
            rng.choice(word_hashes, (5, len(tags))),
        ]
    )


@pytest.mark.parametrize("n_coded", [0, 1, 500, len(HASHES)])
@pytest.mark.parametrize("size", [1, len(HASHES)])
def test_blocks_round_trip_regardless_of_codebook_coverage(n_coded, size):
    encoder = codebook([-7, 3], HASHES[:n_coded])
    ngrams = generate_ngrams([-7, -1, 0, 3, 4], HASHES[:size], HASHES)
    decoded = np.ones_like(ngrams)
    codebook([3, -7], HASHES[:n_coded][::-1]).unpack(encoder.pack(ngrams), decoded)
    assert np.array_equal(decoded, ngrams)


def test_frequent_word_encodes_to_about_two_bytes():
    ngrams = generate_ngrams([3], np.arange(2000, dtype=np.uint64), HASHES[:20_000])
    assert len(codebook([-7, 3], HASHES[:20_000]).pack(ngrams)) < 2.2 * 5 * 2000

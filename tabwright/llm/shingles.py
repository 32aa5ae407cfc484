"""Word shingle sets as 64-bit hashes, and their document frequencies in a corpus."""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame

from tabwright.llm.batches import Columns, map_batches, split_words, slice_text_batches

_WORD_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)
COUNTERS_PER_ROW = 1 << 14


def shingle_sets(texts: pa.StringArray, width: int) -> list[np.ndarray]:
    """Return the sorted, distinct hashes of each text's ``width``-word shingles, after ASCII lowercasing.

    A text with fewer than ``width`` words gives one shingle, and a text with no words gives the empty set.
    """
    words = split_words(pc.ascii_lower(texts))
    vocab = words.distinct.cast(pa.binary()).to_numpy(zero_copy_only=False)
    hashes = np.fromiter(map(xxhash.xxh3_64_intdigest, vocab), np.uint64, len(vocab))[
        words.codes
    ]
    # ngram_hashes[n - 1][i] is the hash of the n-gram starting at word i.
    ngram_hashes = [hashes]
    for n_words in range(1, width):
        ngram_hashes.append(ngram_hashes[-1][:-1] * _WORD_MULTIPLIER + hashes[n_words:])

    def distinct_shingles(start: int, end: int) -> np.ndarray:
        n_words = max(1, min(width, end - start))
        sorted_hashes = np.sort(
            ngram_hashes[n_words - 1][start : end - n_words + 1].view(np.int64)
        )
        return np.append(
            sorted_hashes[:1],
            sorted_hashes[1:][sorted_hashes[1:] != sorted_hashes[:-1]],
        )

    return [
        distinct_shingles(start, end) for start, end in pairwise(words.offsets.tolist())
    ]


def _serialize_counters(counters: np.ndarray) -> bytes:
    return counters.astype(np.min_scalar_type(counters.max())).tobytes()


def _deserialize_counters(packed: bytes) -> np.ndarray:
    return np.frombuffer(packed, f"u{len(packed) // COUNTERS_PER_ROW}")


def shingle_frequencies(texts: DataFrame, width: int, n_counters: int) -> np.ndarray:
    """Estimate shingle document frequencies in a fixed-size counter array indexed by ``hash % n_counters``.

    Each counter is an upper bound on the document frequency of every shingle that maps to it. Tasks count locally and
    their arrays are then summed stripe by stripe, so no shingles are shuffled.
    """
    n_stripes = -(-n_counters // COUNTERS_PER_ROW)

    def count_shingles(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        counters = np.zeros(n_stripes * COUNTERS_PER_ROW, np.uint32)
        for batch in slice_text_batches(batches):
            np.add.at(
                counters,
                np.concatenate(shingle_sets(batch["text"], width)) % n_counters,
                np.uint32(1),
            )
        if counters.any():
            yield range(n_stripes), [
                _serialize_counters(stripe)
                for stripe in counters.reshape(n_stripes, -1)
            ]

    def merge_counters(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        totals = defaultdict(lambda: np.zeros(COUNTERS_PER_ROW, np.uint64))
        for batch in batches:
            for stripe_no, packed in zip(
                batch["stripe_no"].to_pylist(), batch["counters"]
            ):
                totals[stripe_no] += _deserialize_counters(packed.as_py())
        yield list(totals), [_serialize_counters(stripe) for stripe in totals.values()]

    schema = "stripe_no int, counters binary"
    stripes = map_batches(
        map_batches(texts.select("text"), count_shingles, schema).repartition(
            "stripe_no"
        ),
        merge_counters,
        schema,
    )
    frequencies = np.zeros((n_stripes, COUNTERS_PER_ROW), np.uint32)
    for stripe_no, packed in stripes.collect():
        frequencies[stripe_no] = np.minimum(
            _deserialize_counters(packed), np.uint64(np.iinfo(frequencies.dtype).max)
        )
    return frequencies.ravel()[:n_counters]

"""Word-level log-likelihood ratios for text quality, learned from labelled texts.

Feature hashing keeps the model size independent of the vocabulary. Texts are assigned to folds by hash and scored
out-of-fold to avoid label leakage. Scores on labelled texts are therefore as reliable as those on unseen texts, so a
downstream model learns the correct weight for this feature.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame

from tabwright.llm.batches import Columns, map_batches, split_words, slice_text_batches

N_FOLDS, N_BUCKETS = 4, 1 << 17
# Smoothing pseudo-count per bucket, split between good and bad in the same proportion as the overall counts.
PRIOR_WEIGHT = 2.0


def _hash_to_buckets(values: pa.StringArray, n_buckets: int) -> np.ndarray:
    encoded = values.cast(pa.binary()).to_numpy(zero_copy_only=False)
    return (
        np.fromiter(map(xxhash.xxh3_64_intdigest, encoded), np.uint64, len(values))
        % n_buckets
    ).astype(np.int64)


def iter_word_buckets(
    texts: pa.StringArray,
) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Yield each text's word IDs, the count of each distinct word, and those words' bucket indices in its fold."""
    words = split_words(texts)
    buckets = _hash_to_buckets(words.distinct, N_BUCKETS)
    for fold, word_ids in zip(
        _hash_to_buckets(texts, N_FOLDS), np.split(words.codes, words.offsets[1:-1])
    ):
        unique_ids, counts = np.unique(word_ids, return_counts=True)
        yield word_ids, counts, fold * N_BUCKETS + buckets[unique_ids]


@dataclass(frozen=True)
class WordLogRatios:
    """Out-of-fold log ratios of document frequency in good versus bad texts, per fold and bucket."""

    log_ratios: np.ndarray

    @classmethod
    def fit(cls, examples: DataFrame) -> WordLogRatios:
        """Fit on ``text`` and ``target``, the probability that the text is good. Duplicate texts count once."""

        def count_buckets(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
            good, bad = np.zeros((2, N_FOLDS * N_BUCKETS))
            for batch in slice_text_batches(batches):
                for target, (_, _, bucket_ids) in zip(
                    batch["target"].to_pylist(), iter_word_buckets(batch["text"])
                ):
                    good[bucket_ids] += target
                    bad[bucket_ids] += 1 - target
            bucket_ids = np.flatnonzero(good + bad)
            yield bucket_ids, good[bucket_ids], bad[bucket_ids]

        texts = examples.groupBy("text").avg("target").toDF("text", "target")
        counts = (
            map_batches(texts, count_buckets, "cell int, good double, bad double")
            .groupBy("cell")
            .sum("good", "bad")
        )
        bucket_ids, *sums = (column.to_numpy() for column in counts.toArrow())
        in_fold = np.zeros((2, N_FOLDS, N_BUCKETS))
        in_fold.reshape(2, -1)[:, bucket_ids] = sums
        out_of_fold = in_fold.sum(axis=1, keepdims=True) - in_fold
        totals = out_of_fold.sum(axis=2, keepdims=True) + 1
        log_good, log_bad = np.log1p(
            out_of_fold / (PRIOR_WEIGHT * totals / totals.sum(axis=0))
        )
        return cls((log_good - log_bad).astype(np.float32).ravel())

    def of(self, bucket_ids: np.ndarray) -> float:
        """Return the mean log ratio over a text's distinct words. Words unseen in training contribute zero."""
        return self.log_ratios[bucket_ids].mean()

"""A probabilistic suffix tree over words (Ron, Singer and Tishby 1996), stored as two DataFrames per depth.

The root is a unigram model with add-one smoothing. Each deeper node is a frequent context. It stores probabilities for
the tokens that often follow it, and distributes the remaining mass over all other tokens by backing off to its parent,
the context that is one word shorter. All probabilities are stored as lifts: log10 ratios to the parent's probability.

An n-gram is identified by a 64-bit hash, its ``key``. Its ``context`` is the key of all but its last word, and its
``suffix`` is the key of all but its first.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass, replace

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit, log10

from tabwright.llm.key_filter import in_cache_sized_steps
from tabwright.runtime import union_all


def _splitmix64_finalize(bits: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finalizer."""
    bits = (bits ^ bits >> 30) * 0xBF58476D1CE4E5B9
    bits = (bits ^ bits >> 27) * 0x94D049BB133111EB
    return bits ^ bits >> 31


@in_cache_sized_steps
def sequence_keys(contexts: np.ndarray, suffixes: np.ndarray) -> np.ndarray:
    """Compute n-gram keys from their context and suffix keys."""
    return _splitmix64_finalize(
        _splitmix64_finalize(contexts.view(np.uint64)) + suffixes.view(np.uint64)
    ).view(np.int64)


@dataclass(frozen=True)
class NgramLevel:
    """The frequent n-grams of one order, and their contexts.

    ``sequences`` has each n-gram's count ``n`` and the probability (``chance``) and ``lift`` of its last token.
    ``contexts`` has each context's count ``context_n``, its ``parent``, its ``gain``, and the backoff weight
    (``other_lift``) for tokens without an explicit estimate.
    """

    sequences: DataFrame
    contexts: DataFrame


@dataclass(frozen=True)
class SuffixTree:
    """A suffix tree whose root, ``words``, has each token's ``key``, count ``n`` and unigram probability ``chance``.

    ``store`` materializes the DataFrames of each level.
    """

    words: DataFrame
    store: Callable[[DataFrame], DataFrame]
    levels: tuple[NgramLevel, ...] = ()

    @property
    def longest(self) -> DataFrame:
        """The n-grams of the deepest level, or the unigrams if there are no levels."""
        return (
            self.levels[-1].sequences
            if self.levels
            else self.words.withColumn("suffix", lit(None).cast("bigint"))
        )

    def deepened(self, counts: DataFrame, prior_weight: float) -> SuffixTree:
        """Return a tree with one more level, built from its n-grams' ``key``, ``context``, ``suffix`` and ``n``.

        Each context's estimates are smoothed toward its parent's with ``prior_weight`` pseudo-counts.
        """
        context_counts = self.longest.selectExpr(
            "key as context", "n as context_n", "suffix as parent"
        )
        parent_probs = self.longest.selectExpr(
            "key as suffix", "chance as parent_chance"
        )
        n = col("n")
        context_n = col("context_n")
        parent_prob = col("parent_chance")
        # Discount each count by one to offset the selection bias from keeping only frequent n-grams.
        prob = (n - 1 + prior_weight * parent_prob) / (context_n + prior_weight)
        joined = counts.join(context_counts, "context").join(parent_probs, "suffix")
        sequences = self.store(
            joined.withColumns({"chance": prob, "lift": log10(prob / parent_prob)})
        )

        backoff_weight = log10((1 - F.sum("chance")) / (1 - F.sum(parent_prob)))
        weighted_divergence = (
            F.sum(n * col("lift")) + (context_n - F.sum(n)) * backoff_weight
        )
        contexts = sequences.groupBy("context", "context_n", "parent").agg(
            backoff_weight.alias("other_lift"),
            (weighted_divergence / count("*")).alias("gain"),
        )
        return replace(self, levels=(*self.levels, NgramLevel(sequences, contexts)))

    def pruned(self, min_gain: float) -> SuffixTree:
        """Return a tree with only the contexts that pass the divergence test, and their suffixes.

        A context passes if its count times its divergence from its parent is at least ``min_gain`` per estimate.
        """
        levels = []
        for level in reversed(self.levels):
            contexts = level.contexts
            is_retained = col("gain") >= min_gain
            if levels:
                parents = (
                    levels[0]
                    .contexts.selectExpr("parent as context", "true as is_needed")
                    .distinct()
                )
                contexts = contexts.join(parents, "context", "left")
                is_retained = is_retained | col("is_needed")
            levels.insert(
                0,
                replace(
                    level,
                    contexts=self.store(contexts.filter(is_retained).drop("is_needed")),
                ),
            )
        return replace(self, levels=tuple(levels))

    def weights(self) -> DataFrame:
        """Return each ``key`` with its count ``n``, ``is_word``, and the ``lift`` that each occurrence adds to a text.

        A retained context adds its ``other_lift``, and each of its n-grams adds ``lift - other_lift``. Summed over a
        text, this scores each token by its probability given the longest retained suffix of its history.
        """
        parts = [self.words.selectExpr("key", "n", "true as is_word", "0d as lift")]
        for level in self.levels:
            ngrams = level.sequences.join(
                level.contexts.select("context", "other_lift"), "context"
            )
            parts += [
                level.contexts.selectExpr(
                    "context as key",
                    "context_n as n",
                    "false as is_word",
                    "other_lift as lift",
                ),
                ngrams.selectExpr(
                    "key", "n", "false as is_word", "lift - other_lift as lift"
                ),
            ]
        aggregates = (
            F.max("n").alias("n"),
            F.max("is_word").alias("is_word"),
            F.sum("lift").alias("lift"),
        )
        return union_all(parts).groupBy("key").agg(*aggregates)

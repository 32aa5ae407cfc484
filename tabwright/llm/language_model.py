"""Score texts with a probabilistic suffix tree trained on a whole corpus.

The vocabulary and the tree are tables that grow with the corpus, so only their most frequent entries (the head) are
broadcast. The remaining entries (the tail) are sharded, and each block of texts queries a shard with one compressed
run. Bloom filters drop irrelevant n-grams before the shuffles. Broadcast and filter sizes do not affect the scores.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass
from functools import cached_property
from itertools import groupby
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrays_zip,
    coalesce,
    col,
    count,
    inline,
    lit,
    monotonically_increasing_id,
)

from tabwright.llm.batches import (
    SLICE_BYTES,
    Columns,
    map_batches,
    split_words,
    slice_text_batches,
    sanitized_text,
)
from tabwright.llm.block_lookup import iter_blocks
from tabwright.llm.key_filter import KeyFilter
from tabwright.llm.packed_counts import (
    MAX_KEYS_IN_MEMORY,
    LARGE_ROW_PARQUET_OPTIONS,
    RUN_SCHEMA,
    count_shards,
    encode_shard_runs,
    map_shards,
    compress_ints,
    encode_run,
    argsort_by_high_bits,
    assign_shards,
    decompress_ints,
    decode_run,
)
from tabwright.llm.suffix_tree import SuffixTree, sequence_keys
from tabwright.runtime import ScratchTables, get_shuffle_partitions, stored

# Words are never empty, so this sentinel cannot collide with one.
END_TOKEN = ""
HEAD_SIZE = 1_000_000
WORDS_PER_BLOCK = SLICE_BYTES // 16


def hash_words(words: Sequence[str] | pa.StringArray) -> np.ndarray:
    """Hash words to the 64-bit keys used in the suffix tree."""
    word_bytes = pa.array(words).cast(pa.binary()).to_numpy(zero_copy_only=False)
    return np.fromiter(
        map(xxhash.xxh3_64_intdigest, word_bytes), np.uint64, len(words)
    ).view(np.int64)


class _NGrams(NamedTuple):
    """The n-grams of a given ``length`` ending at each token of a batch. ``offsets`` marks where each text starts."""

    keys: np.ndarray
    is_possible: np.ndarray
    offsets: np.ndarray
    length: int = 1

    def within(self, key_filter: KeyFilter) -> _NGrams:
        is_possible = self.is_possible.copy()
        indices = np.flatnonzero(self.is_possible)
        is_possible[indices] = key_filter.may_hold(self.keys[indices])
        return self._replace(is_possible=is_possible)

    def extended(self) -> _NGrams:
        """Extend each n-gram by one word. It remains a candidate only if its prefix and suffix both are.

        Every text ends with the end token, which also serves as the only context of a text's first token.
        """
        is_possible = self.is_possible & np.roll(self.is_possible, 1)
        if self.length > 1:
            is_possible[self.offsets[:-1]] = False
        return _NGrams(
            sequence_keys(np.roll(self.keys, 1), self.keys),
            is_possible,
            self.offsets,
            self.length + 1,
        )


class _Tokens(NamedTuple):
    """ASCII-lowercased tokens, dictionary-encoded as indices into ``keys``. Each text ends with the end token."""

    keys: np.ndarray
    places: np.ndarray
    offsets: np.ndarray

    @classmethod
    def of(cls, texts: pa.StringArray) -> _Tokens:
        words = split_words(pc.ascii_lower(texts))
        codes = np.insert(words.codes, words.offsets[1:], len(words.distinct))
        keys = np.append(hash_words(words.distinct), hash_words([END_TOKEN]))
        return cls(keys, codes, words.offsets + np.arange(len(words.offsets)))

    def sequences(self) -> _NGrams:
        return _NGrams(
            self.keys[self.places], np.ones(len(self.places), bool), self.offsets
        )


def _build_token_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
    for batch in slice_text_batches(batches):
        yield [[compress_ints(values)] for values in _Tokens.of(batch["text"])]


def _read_token_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[_Tokens]:
    for block in iter_blocks(batches):
        yield _Tokens(
            *[decompress_ints(block[name].as_py()) for name in _Tokens._fields]
        )


def _factorize(keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return an integer code for each key, and the index of one occurrence of each distinct key."""
    codes, unique_keys = pd.factorize(keys)
    indices = np.empty(len(unique_keys), np.int64)
    indices[codes] = np.arange(len(keys))
    return codes, indices


def _merge_shard_counts(
    rows: Iterator[dict], key_func: Callable[..., np.ndarray]
) -> np.ndarray:
    """Sum counts by key across runs. A run's last row holds the counts, and its other rows go to ``key_func``."""

    def merge_runs(runs: list[np.ndarray]) -> np.ndarray:
        *key_parts, counts = np.concatenate(runs, axis=1)
        codes, indices = _factorize(key_func(*key_parts))
        return np.stack(
            [
                *(part[indices] for part in key_parts),
                np.bincount(codes, counts).astype(np.int64),
            ]
        )

    runs, n_unmerged = [], 0
    for row in rows:
        runs.append(row["run"])
        if (n_unmerged := n_unmerged + row["run"].shape[1]) > MAX_KEYS_IN_MEMORY:
            runs, n_unmerged = [merge_runs(runs)], 0
    return merge_runs(runs)


def _count_words(blocks: DataFrame) -> DataFrame:
    n_shards = count_shards(blocks.sparkSession, blocks.count() * WORDS_PER_BLOCK)

    def count_per_block(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        for tokens in _read_token_blocks(batches):
            keys = tokens.keys[order := argsort_by_high_bits(tokens.keys)]
            yield encode_shard_runs(
                assign_shards(keys, n_shards), keys, np.bincount(tokens.places)[order]
            )

    def merge_counts(_: int, rows: Iterator[dict]) -> Iterator[Columns]:
        yield _merge_shard_counts(rows, lambda keys: keys)

    return map_shards(
        map_batches(blocks, count_per_block, RUN_SCHEMA),
        merge_counts,
        "key bigint, n bigint",
        n_shards,
    )


def _count_extensions(
    blocks: DataFrame, filters: Sequence[Broadcast], min_count: int, n_shards: int
) -> DataFrame:
    """Count the frequent n-grams of the next length, given a filter of the frequent ones at each shorter length."""

    def count_per_block(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        for tokens in _read_token_blocks(batches):
            unigrams = tokens.sequences()._replace(
                is_possible=filters[0].value.may_hold(tokens.keys)[tokens.places]
            )
            prev_keys = unigrams.keys
            ngrams = unigrams.extended()
            for key_filter in filters[1:]:
                prev_keys = ngrams.keys
                ngrams = ngrams.within(key_filter.value).extended()
            ends = np.flatnonzero(ngrams.is_possible)
            codes, indices = _factorize(ngrams.keys[ends])
            # Sort by context, because adjacent equal values compress well.
            order = argsort_by_high_bits(prev_keys[ends[indices] - 1])
            ends = ends[indices[order]]
            counts = np.bincount(codes)[order]
            yield encode_shard_runs(
                assign_shards(ngrams.keys[ends], n_shards),
                prev_keys[ends - 1],
                prev_keys[ends],
                counts,
            )

    def merge_counts(_: int, rows: Iterator[dict]) -> Iterator[Columns]:
        totals = _merge_shard_counts(rows, sequence_keys)
        contexts, suffixes, counts = totals[:, totals[2] >= min_count]
        yield sequence_keys(contexts, suffixes), contexts, suffixes, counts

    schema = "key bigint, context bigint, suffix bigint, n bigint"
    return map_shards(
        map_batches(blocks, count_per_block, RUN_SCHEMA), merge_counts, schema, n_shards
    )


@dataclass(frozen=True)
class _Weights:
    """A subset of ``SuffixTree.weights``. ``values`` holds each key's ``log_count`` and ``lift``, then a zero row."""

    keys: np.ndarray
    values: np.ndarray

    @classmethod
    def of(cls, keys: np.ndarray, *values: np.ndarray) -> _Weights:
        return cls(keys, np.pad(np.column_stack(values), [(0, 1), (0, 0)]))

    @cached_property
    def index(self) -> pd.Index:
        return pd.Index(self.keys)

    def at(self, indices: np.ndarray) -> np.ndarray:
        """Return the ``log_count`` and ``lift`` rows for positions in ``index``, with zeros for -1 (key not found)."""
        return self.values.take(indices, axis=0).T


def _get_min_head_count(weights: DataFrame, head_size: int) -> int:
    # The histogram is safe to collect: counts that sum to N have fewer than sqrt(2 N) distinct values.
    histogram = weights.groupBy("n").count().toArrow().sort_by([("n", "descending")])
    return (
        int(
            histogram["n"]
            .to_numpy()[np.cumsum(histogram["count"].to_numpy()) > head_size]
            .max(initial=0)
        )
        + 1
    )


def _aggregate_by_text(
    text_ids: np.ndarray, values: np.ndarray, counts: np.ndarray | int = 1
) -> tuple:
    """Return each text's id, known-word count and ``log_count`` and ``lift`` sums. ``text_ids`` must be sorted."""
    starts = np.flatnonzero(np.diff(text_ids, prepend=-1))
    return text_ids[starts], np.stack(
        [np.add.reduceat(arr * counts, starts) for arr in (np.sign(values[0]), *values)]
    )


def _ask(
    rows: pa.RecordBatch,
    head: _Weights,
    key_filter: KeyFilter,
    depth: int,
    n_shards: int,
) -> Columns:
    """Score one block against the head, and encode the per-text counts of other keys as shard lookup requests."""
    tokens = _Tokens.of(rows["text"])
    totals = np.zeros((3, len(rows)))
    tail_entries = []
    ngrams = tokens.sequences()
    token_text_ids = np.repeat(np.arange(len(rows)), np.diff(tokens.offsets))
    keys = ngrams.keys
    text_ids = token_text_ids
    head_indices = head.index.get_indexer(tokens.keys)[tokens.places]
    while True:
        unique_ids, sums = _aggregate_by_text(text_ids, head.at(head_indices))
        totals[:, unique_ids] += sums
        missing = np.flatnonzero(head_indices < 0)
        tail_entries.append((keys[missing], text_ids[missing]))
        if ngrams.length > depth:
            break
        ngrams = ngrams.extended()
        candidates = np.flatnonzero(ngrams.within(key_filter).is_possible)
        keys = ngrams.keys[candidates]
        text_ids = token_text_ids[candidates]
        head_indices = head.index.get_indexer(keys)

    keys, text_ids = np.concatenate(tail_entries, axis=1)
    order = argsort_by_high_bits(keys)
    keys, text_ids = keys[order], text_ids[order]
    starts = np.flatnonzero(np.diff(keys, prepend=0) | np.diff(text_ids, prepend=-1))
    keys, text_ids, counts = (
        keys[starts],
        text_ids[starts],
        np.diff(starts, append=len(keys)),
    )
    runs = encode_shard_runs(assign_shards(keys, n_shards), keys, text_ids, counts)
    doc_columns = rows["doc_id"], np.diff(tokens.offsets), totals.ravel()
    return *[pa.ListArray.from_arrays([0, len(arr)], arr) for arr in doc_columns], *[
        [column] for column in runs
    ]


def _compute_shard_scores(_: int, rows: Iterator[dict]) -> Iterator[Columns]:
    """Yield one shard's partial scores for each block. The weight rows, with a null ``block_no``, must come first."""
    weight_runs = [np.zeros((3, 0), np.int64)]
    weights = None
    for row in rows:
        if row["block_no"] is None:
            weight_runs.append(row["run"])
            continue
        if weights is None:
            keys, *values = np.concatenate(weight_runs, axis=1)
            weights = _Weights.of(keys, *[bits.view(np.float64) for bits in values])
        keys, text_ids, counts = row["run"]
        # Downcast so that NumPy can use radix sort, which it only does for narrow integer types.
        order = np.argsort(
            text_ids.astype(np.min_scalar_type(text_ids.max())), kind="stable"
        )
        unique_ids, sums = _aggregate_by_text(
            text_ids[order],
            weights.at(weights.index.get_indexer(keys)[order]),
            counts[order],
        )
        yield [row["block_no"]], [encode_run(unique_ids, *sums.view(np.int64))]


def _merge_shard_scores(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
    """Add the shards' partial scores to each block's totals. Each block must directly precede its shard responses."""
    for _, rows in groupby(iter_blocks(batches), lambda row: row["block_no"].as_py()):
        block = next(rows)
        totals = block["totals"].values.to_numpy().reshape(3, -1).copy()
        for response in (decode_run(row["run"].as_py()) for row in rows):
            totals[:, response[0]] += response[1:].view(np.float64)
        yield block["doc_ids"].values, block["n_tokens"].values, totals[0].astype(
            np.int64
        ), *totals[1:]


@dataclass(frozen=True)
class SuffixTreeModel:
    """A language model of the ``text`` column. Null or blank text is just the end token; duplicate rows all count.

    Results are exact barring collisions between the 64-bit hashes of words and n-grams.
    """

    n_tokens: int
    n_distinct: int
    depth: int
    weights: DataFrame
    tree: SuffixTree | None = None

    @classmethod
    def fit(
        cls,
        docs: DataFrame,
        max_depth: int = 3,
        min_count: int = 4,
        min_gain: float = 1.0,
        prior_weight: float = 10.0,
        keep_tree: bool = True,
    ) -> SuffixTreeModel:
        """Fit the model with one pass for unigram counts and one per context length, up to ``max_depth`` words.

        An n-gram is frequent if it occurs at least ``min_count`` times, regardless of corpus size.
        See ``SuffixTree`` for ``min_gain`` and ``prior_weight``. An empty table gives an empty vocabulary.
        Scoring only needs ``weights``, which encodes the whole tree. If ``keep_tree`` is False, the intermediate
        tables are deleted.
        """
        spark = docs.sparkSession
        schema = ", ".join(f"{name} binary" for name in _Tokens._fields)
        with ScratchTables(spark) as scratch:
            blocks = scratch.store(
                map_batches(docs.select(sanitized_text()), _build_token_blocks, schema),
                LARGE_ROW_PARQUET_OPTIONS,
            )
            materialize = stored if keep_tree else scratch.store
            word_counts = materialize(_count_words(blocks))
            n_tokens, n_distinct = word_counts.agg(
                coalesce(F.sum("n"), lit(0)), count("*")
            ).first()

            probability = (col("n") + 1) / (n_tokens + n_distinct + 1)
            tree, filters = (
                SuffixTree(word_counts.withColumn("chance", probability), materialize),
                (),
            )
            while len(tree.levels) < max_depth:
                key_filter = KeyFilter.of(tree.longest.where(col("n") >= min_count))
                if not key_filter.cells.any():
                    break
                filters = (*filters, spark.sparkContext.broadcast(key_filter))
                ngram_counts = _count_extensions(
                    blocks, filters, min_count, count_shards(spark, n_tokens)
                )
                tree = tree.deepened(ngram_counts, prior_weight)
            scratch.free(blocks)
            for key_filter in filters:
                key_filter.destroy()
            tree = tree.pruned(min_gain)
            weights = tree.weights().selectExpr(
                "key", "n", "if(is_word, log10(n + 1), 0) as log_count", "lift"
            )
            return cls(
                n_tokens,
                n_distinct,
                len(tree.levels),
                stored(weights),
                tree if keep_tree else None,
            )

    def score(self, docs: DataFrame, head_size: int = HEAD_SIZE) -> DataFrame:
        """Return each row's ``doc_id``, ``n_tokens``, ``n_known`` (tokens seen in training) and log10 probabilities.

        ``base_score`` uses an add-one smoothed unigram model that treats all unknown words as one token, and ``score``
        uses the suffix tree. Null ids and duplicate rows are preserved, and other columns are ignored. Up to
        ``head_size`` model entries are broadcast, and the rest are looked up in shards.
        """
        spark = docs.sparkSession
        depth = self.depth
        min_head_count = _get_min_head_count(self.weights, head_size)
        in_head = col("n") >= min_head_count
        columns = ("key", "log_count", "lift")
        head = _Weights.of(
            *[
                arr.to_numpy()
                for arr in self.weights.where(in_head).select(*columns).toArrow()
            ]
        )
        model_broadcast = spark.sparkContext.broadcast(
            (head, KeyFilter.of(self.weights))
        )
        n_shards = count_shards(spark, self.weights.count())
        id_type = docs.schema["doc_id"].dataType.simpleString()

        def score_against_head(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
            for batch in slice_text_batches(batches):
                yield _ask(batch, *model_broadcast.value, depth, n_shards)

        def shard_weights(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
            for keys, *values in (
                [arr.to_numpy() for arr in batch.columns] for batch in batches
            ):
                yield encode_shard_runs(
                    assign_shards(keys, n_shards),
                    keys,
                    *[arr.view(np.int64) for arr in values],
                )

        block_schema = f"""doc_ids array<{id_type}>, n_tokens array<bigint>, totals array<double>,
            shard array<bigint>, run array<binary>"""
        with ScratchTables(spark) as scratch:
            blocks = map_batches(
                docs.select("doc_id", sanitized_text()),
                score_against_head,
                block_schema,
            )
            blocks = scratch.store(
                blocks.withColumn("block_no", monotonically_increasing_id()),
                LARGE_ROW_PARQUET_OPTIONS,
            )
            requests = blocks.select("block_no", inline(arrays_zip("shard", "run")))
            tail_weights = map_batches(
                self.weights.where(~in_head).select(*columns), shard_weights, RUN_SCHEMA
            )
            shard_rows = requests.unionByName(tail_weights, allowMissingColumns=True)
            responses = map_shards(
                shard_rows,
                _compute_shard_scores,
                "block_no bigint, run binary",
                n_shards,
                "block_no",
            )
            partials = blocks.drop("shard", "run").unionByName(
                responses, allowMissingColumns=True
            )
            partials = partials.repartition(get_shuffle_partitions(spark), "block_no")
            schema = f"doc_id {id_type}, n_tokens bigint, n_known bigint, log_counts double, lift double"
            totals = stored(
                map_batches(
                    partials.sortWithinPartitions("block_no", "run"),
                    _merge_shard_scores,
                    schema,
                )
            )
        base_score = col("log_counts") - col("n_tokens") * math.log10(
            self.n_tokens + self.n_distinct + 1
        )
        scores = base_score.alias("base_score"), (base_score + col("lift")).alias(
            "score"
        )
        return totals.select("doc_id", "n_tokens", "n_known", *scores)

"""Detect and remove benchmark contamination in a corpus.

The benchmark's word n-grams are compiled into Wu-Manber tables and broadcast, so the corpus is searched in one scan
without a shuffle. A benchmark too large to broadcast is split into shards of bounded size, with one scan per shard.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from numpy.lib.stride_tricks import sliding_window_view
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    array_compact,
    array_join,
    array_union,
    coalesce,
    col,
    collect_list,
    concat,
    concat_ws,
    count,
    expr,
    flatten,
    greatest,
    lit,
    octet_length,
    reduce,
    sort_array,
    try_element_at,
    when,
)

from tabwright.llm.batches import (
    Columns,
    map_batches,
    map_texts,
    prepare_workers,
    slice_text_batches,
    sanitized_text,
)
from tabwright.llm.rows import content_key, unpack_row, pack_row
from tabwright.llm.word_scan import (
    ScannedWords,
    build_byte_mask,
    concat_ranges,
    scan_words,
)
from tabwright.llm.wu_manber import WuManber
from tabwright.operators.running_totals import running_totals
from tabwright.runtime import materialize_lookup_table, stored, union_all

# All non-alphanumeric ASCII characters.
SEPARATORS = build_byte_mask(
    bytes(code for code in range(128) if not chr(code).isalnum())
)
WINDOWS_PER_PASSAGE = 4096
_SPAN_FIELDS = ("first_word", "end_word", "first_byte", "end_byte")
_SPANS_TYPE = f"array<struct<{', '.join(f'{name}: bigint' for name in _SPAN_FIELDS)}>>"


class _BenchmarkShard:
    """A compiled benchmark shard. Each distinct n-gram is one pattern, mapped to the items that contain it.

    Each n-gram length has separate tables. Otherwise a one-word item would prevent Wu-Manber from skipping ahead.
    """

    def __init__(self, passages: pa.Table, window: int):
        scanned = scan_words(passages["text"].combine_chunks(), SEPARATORS)
        words = scanned.words.dictionary_encode()
        items = (
            passages["item_id"]
            .combine_chunks()
            .dictionary_encode(null_encoding="encode")
        )
        self.vocabulary = words.dictionary
        self.item_ids = items.dictionary
        symbols = words.indices.to_numpy()
        n_words = np.diff(scanned.offsets)

        self.searches: list[WuManber] = []
        postings = [np.zeros(0, np.int32)]
        posting_counts = [[0]]
        for length in np.unique(np.minimum(n_words, window)).tolist():
            n_windows = (n_words - length + 1) * (np.minimum(n_words, window) == length)
            starts = concat_ranges(scanned.offsets[:-1], n_windows).astype(np.int32)
            windows = (
                sliding_window_view(symbols, length)[starts]
                .view(f"V{symbols.itemsize * length}")
                .ravel()
            )
            _, first_idx, pattern_idx = np.unique(
                windows, return_index=True, return_inverse=True
            )
            pair_keys = np.unique(
                pattern_idx * len(self.item_ids)
                + np.repeat(items.indices.to_numpy(), n_windows)
            )
            self.searches.append(WuManber(symbols, starts[first_idx], length))
            postings.append((pair_keys % len(self.item_ids)).astype(np.int32))
            posting_counts.append(np.bincount(pair_keys // len(self.item_ids)))
        self.holders = np.concatenate(postings)
        self.holder_starts = np.cumsum(np.concatenate(posting_counts), dtype=np.int32)

    def _occurrences(self, scanned: ScannedWords) -> np.ndarray:
        """Return matches sorted by position, as four rows: text index, start word, end word and pattern index."""
        symbols = (
            pc.index_in(scanned.words, self.vocabulary)
            .fill_null(len(self.vocabulary))
            .to_numpy()
        )
        matches = [np.zeros((4, 0), np.int64)]
        pattern_offset = 0
        for matcher in self.searches:
            starts, pattern_idx = matcher.find(symbols)
            text_idx = np.searchsorted(scanned.offsets, starts, "right") - 1
            ends = starts + matcher.length
            within_text = ends <= scanned.offsets[text_idx + 1]
            matches.append(
                np.stack([text_idx, starts, ends, pattern_idx + pattern_offset])[
                    :, within_text
                ]
            )
            pattern_offset += len(matcher.starts)
        matches = np.concatenate(matches, axis=1)
        return matches[:, np.argsort(matches[1], kind="stable")]

    def _items(
        self, n_texts: int, text_idx: np.ndarray, pattern_idx: np.ndarray
    ) -> pa.ListArray:
        item_idx = [self.holders[:0]]
        n_items = np.zeros(n_texts + 1, np.int32)
        for start, end in pairwise(
            [*np.flatnonzero(np.diff(text_idx, prepend=-1)), len(text_idx)]
        ):
            patterns = np.unique(pattern_idx[start:end])
            offsets = self.holder_starts[patterns]
            item_idx.append(
                np.unique(
                    self.holders[
                        concat_ranges(
                            offsets, self.holder_starts[patterns + 1] - offsets
                        )
                    ]
                )
            )
            n_items[text_idx[start] + 1] = len(item_idx[-1])
        item_ids = self.item_ids.take(np.concatenate(item_idx))
        return pa.ListArray.from_arrays(np.cumsum(n_items, dtype=np.int32), item_ids)

    def search(self, texts: pa.StringArray) -> Columns:
        """Return the word count, matched spans and matching item ids for each text."""
        scanned = scan_words(texts, SEPARATORS)
        text_idx, starts, ends, pattern_idx = self._occurrences(scanned)
        spans = _matches_to_spans(scanned, text_idx, starts, ends)
        return (
            np.diff(scanned.offsets),
            spans,
            self._items(len(texts), text_idx, pattern_idx),
        )


def _matches_to_spans(
    scanned: ScannedWords, text_idx: np.ndarray, starts: np.ndarray, ends: np.ndarray
) -> pa.ListArray:
    """Merge sorted matches that overlap or are adjacent into spans, with offsets relative to their own text."""
    max_ends = np.maximum.accumulate(ends)
    is_span_start = (np.diff(text_idx, prepend=-1) > 0) | (
        starts > np.roll(max_ends, 1)
    )
    text_idx = text_idx[is_span_start]
    starts = starts[is_span_start]
    ends = max_ends[np.roll(is_span_start, -1)]
    word_base = scanned.offsets[text_idx]
    byte_base = scanned.text_starts[text_idx]
    fields = [
        starts - word_base,
        ends - word_base,
        scanned.starts[starts] - byte_base,
        scanned.ends[ends - 1] - byte_base,
    ]
    offsets = np.searchsorted(text_idx, np.arange(len(scanned.offsets))).astype(
        np.int32
    )
    return pa.ListArray.from_arrays(
        offsets, pa.StructArray.from_arrays(fields, _SPAN_FIELDS)
    )


def _merge_spans(spans: Column) -> Column:
    """Merge overlapping or adjacent spans found by different shards."""

    def merge_span(acc: Column, span: Column) -> Column:
        last = try_element_at(acc, lit(-1))
        merged = last
        for name in ("end_word", "end_byte"):
            merged = merged.withField(name, greatest(last[name], span[name]))
        extended = array_append(F.slice(acc, 1, F.size(acc) - 1), merged)
        return when(span["first_word"] <= last["end_word"], extended).otherwise(
            array_append(acc, span)
        )

    return reduce(sort_array(spans), array().cast(_SPANS_TYPE), merge_span)


@dataclass(frozen=True)
class Decontaminator:
    """Searches documents ``(doc_id, text)`` for n-grams from a ``benchmark`` of ``(item_id, text)``.

    Words are runs of letters, digits and non-ASCII characters, with A-Z lower-cased. An n-gram is ``window``
    consecutive words of an item, or the whole item if it is shorter. Matches are verified word by word, so there are
    no false positives. A shard holds ``volume_bytes`` of the benchmark, plus at most one passage; its compiled tables
    use about ten times that much memory.

    Null and empty texts have no words in either input, and long texts are never truncated. Every document row is
    checked, including those with null or duplicate ids, and other columns are ignored. Benchmark rows with the same
    id form one item. An item with a null id still matches but is not listed. An empty benchmark matches nothing.
    """

    benchmark: DataFrame
    window: int = 10
    volume_bytes: int = 8 << 20

    def report(self, docs: DataFrame) -> DataFrame:
        """Return ``(doc_id, n_words, n_hit, item_ids, spans)`` for each row. ``item_ids`` are sorted as strings.

        ``spans`` lists the runs of matched words in order, as half-open ranges of word and UTF-8 byte offsets.
        """
        n_hit = expr(
            "reduce(spans, 0L, (total, span) -> total + span.end_word - span.first_word)"
        ).alias("n_hit")
        item_ids = sort_array(array_compact("item_ids")).alias("item_ids")
        return self._search(docs, col("doc_id")).select(
            "doc_id", "n_words", n_hit, item_ids, "spans"
        )

    def item_report(self, docs: DataFrame) -> DataFrame:
        """Return ``(item_id, n_documents, first_doc_id)`` per item, over the rows that contain any of its n-grams.

        Use this on a corpus that a model was already trained on: only items with a count of 0 remain valid for
        evaluation. Map-side partial aggregation prevents skew from items that match a large share of the corpus.
        """
        hits = self.report(docs).selectExpr(
            "explode(item_ids) as item_id", "doc_id", "true as is_hit"
        )
        items = self.benchmark.select(col("item_id").cast("string")).dropna()
        by_item = hits.unionByName(items, allowMissingColumns=True).groupBy("item_id")
        return by_item.agg(
            count("is_hit").alias("n_documents"), F.min("doc_id").alias("first_doc_id")
        )

    def drop_contaminated(self, docs: DataFrame) -> DataFrame:
        """Return the rows that contain no benchmark n-gram, preserving all columns."""
        return unpack_row(self._search(docs, pack_row(docs)).filter("size(spans) = 0"))

    def redact(self, docs: DataFrame, marker: str = "[removed]") -> DataFrame:
        """Replace each matched span in ``text`` with ``marker``, preserving all rows and columns."""
        results = self._search(docs, pack_row(docs)).withColumn(
            "content", expr("binary(make_valid_utf8(row.text))")
        )
        clean_segments = expr(
            "zip_with(array_prepend(spans.end_byte, 0L), array_append(spans.first_byte, bigint(length(content))),"
            " (first, stop) -> string(substring(content, int(first) + 1, int(stop - first))))"
        )
        text = when(F.size("spans") > 0, array_join(clean_segments, marker)).otherwise(
            col("row.text")
        )
        return unpack_row(results.withColumn("row", col("row").withField("text", text)))

    def _passages(self) -> DataFrame:
        """Return ``(item_id, text, volume_no)``. Long items are split into passages that overlap to keep all n-grams."""
        window = self.window

        def split_passages(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
            for items in slice_text_batches(batches):
                scanned = scan_words(items["text"], SEPARATORS)
                n_words = np.diff(scanned.offsets)
                n_passages = (
                    np.maximum(n_words - window, 0) // WINDOWS_PER_PASSAGE + 1
                ) * (n_words > 0)
                item_idx = np.repeat(np.arange(len(items)), n_passages)
                starts = (
                    scanned.offsets[item_idx]
                    + concat_ranges(0 * n_passages, n_passages) * WINDOWS_PER_PASSAGE
                )
                ends = np.minimum(
                    starts + WINDOWS_PER_PASSAGE + window - 1,
                    scanned.offsets[item_idx + 1],
                )
                bounds = zip(scanned.starts[starts], scanned.ends[ends - 1])
                yield items["item_id"].take(item_idx), [
                    scanned.content[a:b].tobytes().decode() for a, b in bounds
                ]

        items = self.benchmark.select(col("item_id").cast("string"), sanitized_text())
        passages = stored(
            map_batches(items, split_passages, "item_id string, text string").distinct()
        )
        size = octet_length(concat_ws(" ", "item_id", "text"))
        with_totals = running_totals(
            passages, [], ["item_id", "text"], {"n_bytes": size}
        )
        return with_totals.selectExpr(
            "item_id", "text", f"(n_bytes - 1) div {self.volume_bytes} as volume_no"
        )

    def _volumes(self) -> Iterator[tuple[Broadcast[_BenchmarkShard], bool]]:
        """Compile and broadcast one shard at a time, yielding ``(shard, is_last)``."""
        spark = self.benchmark.sparkSession
        passages = self._passages()
        prepare_workers(spark)
        shard_ids = sorted(
            row.volume_no for row in passages.select("volume_no").distinct().collect()
        ) or [0]
        for shard_id in shard_ids:
            shard = _BenchmarkShard(
                passages.filter(col("volume_no") == shard_id).toArrow(), self.window
            )
            yield spark.sparkContext.broadcast(shard), shard_id == shard_ids[-1]

    def _search(self, docs: DataFrame, passthrough: Column) -> DataFrame:
        """Return ``passthrough``, ``n_words``, ``spans`` and ``item_ids``. Non-final shards materialize only matches."""

        def scan(shard: Broadcast[_BenchmarkShard], *columns: Column) -> DataFrame:
            result_schema = (
                f"n_words bigint, spans {_SPANS_TYPE}, item_ids array<string>"
            )
            return map_texts(
                docs.select(*columns, sanitized_text()),
                lambda texts: shard.value.search(texts),
                result_schema,
            )

        key, shard_matches = content_key("text"), []
        for shard, is_last in self._volumes():
            if not is_last:
                shard_matches.append(
                    stored(scan(shard, key).filter("size(spans) > 0").distinct())
                )
                shard.destroy()
        if not shard_matches:
            return scan(shard, passthrough)
        aggregations = [
            flatten(collect_list(name)).alias(f"more_{name}")
            for name in ("spans", "item_ids")
        ]
        prior_matches = materialize_lookup_table(
            union_all(shard_matches).groupBy("key").agg(*aggregations)
        )
        return (
            scan(shard, passthrough, key)
            .join(prior_matches, "key", "left")
            .withColumns(
                {
                    "spans": coalesce(
                        _merge_spans(concat("spans", "more_spans")), "spans"
                    ),
                    "item_ids": coalesce(
                        array_union("item_ids", "more_item_ids"), "item_ids"
                    ),
                }
            )
        )

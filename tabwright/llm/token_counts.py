"""Exact token counting with a tokenizer compiled into finite-state transducers."""

from __future__ import annotations

import json
import re
from bisect import bisect_right
from collections import defaultdict
from collections.abc import Callable, Iterable, Iterator, Sequence
from functools import cache, cached_property, reduce
from itertools import accumulate
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array_sort, arrow_udf, collect_list, expr, struct
from tokenizers import Tokenizer

from tabwright.llm.batches import (
    Columns,
    map_batches,
    sum_segments,
    slice_text_batches,
    sanitized_text,
)
from tabwright.llm.tokenizer_files import read_definition
from tabwright.llm.transducers import BETWEEN_PIECES, BpeTokenCounter, Passage, Splitter
from tabwright.runtime import get_shuffle_partitions, stored

MAPS_PER_GROUP = 32
# A boundary between pre-tokenizer pieces depends on fewer than this many characters on either side.
SPLITTER_MEMORY = 8
_EMPTY_STATE_MAP = [(BETWEEN_PIECES, BETWEEN_PIECES, 0)]


class Chunk(NamedTuple):
    """The bytes of ``window`` from ``entry_at`` to ``exit_at``. The rest of the window overlaps adjacent chunks."""

    window: str
    entry_at: int
    exit_at: int


def _require_byte_level_bpe(spec: dict) -> None:
    model = spec["model"]
    pre_tokenizer = spec["pre_tokenizer"] or {}
    unsupported_options = (
        "dropout",
        "continuing_subword_prefix",
        "end_of_word_suffix",
        "ignore_merges",
    )
    is_plain_bpe = model.get("type") == "BPE" and not any(
        model.get(option) for option in unsupported_options
    )
    uses_standard_split = pre_tokenizer.get(
        "type"
    ) == "ByteLevel" and pre_tokenizer.get("use_regex", True)
    modifies_text = spec["normalizer"] or pre_tokenizer.get("add_prefix_space")
    has_token_flags = any(
        token[flag]
        for token in spec["added_tokens"]
        for flag in ("single_word", "lstrip", "rstrip")
    )
    if not is_plain_bpe or not uses_standard_split or modifies_text or has_token_flags:
        raise ValueError(
            "Only a byte-level BPE with the standard split pattern and no normalizer can be compiled."
        )


class CompiledTokenizer:
    """A token counter that matches the ``tokenizers`` library. The transducers are built lazily on first use."""

    def __init__(self, definition: str):
        spec = json.loads(definition)
        _require_byte_level_bpe(spec)
        self._definition = definition
        specials = sorted(
            (token["content"] for token in spec["added_tokens"]), key=len, reverse=True
        )
        self._special_pattern = "|".join(rf"\Q{special}\E" for special in specials)
        self._specials = specials
        self._reach = max(
            [
                *map(len, spec["model"]["vocab"]),
                *(len(special.encode()) for special in specials),
            ]
        )
        # If special tokens can overlap, which ones match depends on arbitrarily distant text, so chunking is unsafe.
        suffixes = tuple(
            special[start:] for special in specials for start in range(1, len(special))
        )
        self.can_cut = not any(special.startswith(suffixes) for special in specials)

    @cached_property
    def _splitter(self) -> Splitter:
        return Splitter(
            Tokenizer.from_str(self._definition).pre_tokenizer.pre_tokenize_str
        )

    @cached_property
    def _counter(self) -> BpeTokenCounter:
        merges = json.loads(self._definition)["model"]["merges"]
        return BpeTokenCounter(
            [merge.split(" ") if isinstance(merge, str) else merge for merge in merges]
        )

    def count(self, texts: pa.StringArray) -> np.ndarray:
        """Return the number of tokens in each text. Each special token counts as one."""
        if not self._special_pattern:
            return self._count_ordinary(texts)
        parts = pc.split_pattern_regex(texts, self._special_pattern)
        offsets = parts.offsets.to_numpy()
        return (
            sum_segments(self._count_ordinary(parts.flatten()), offsets)
            + np.diff(offsets)
            - 1
        )

    def _pieces(self, texts: pa.StringArray) -> tuple[pa.LargeBinaryArray, np.ndarray]:
        """Pre-tokenize the texts and return a flat array of pieces, with each text's offset into it."""
        joined = "".join(texts.to_pylist())
        text_offsets = np.concatenate(
            [[0], np.cumsum(pc.utf8_length(texts).to_numpy())]
        )
        code_points = np.frombuffer(joined.encode("utf-32-le"), "<u4")
        piece_offsets = self._splitter.piece_offsets(code_points, text_offsets)
        # Convert character offsets to byte offsets: UTF-8 needs one more byte from each of these code points on.
        extra_bytes = sum(
            np.searchsorted(np.flatnonzero(code_points >= bound), piece_offsets)
            for bound in (0x80, 0x800, 0x10000)
        )
        buffers = [
            None,
            pa.py_buffer(piece_offsets + extra_bytes),
            pa.py_buffer(joined.encode()),
        ]
        pieces = pa.Array.from_buffers(
            pa.large_binary(), len(piece_offsets) - 1, buffers
        )
        return pieces, np.searchsorted(piece_offsets, text_offsets)

    def _count_ordinary(self, texts: pa.StringArray) -> np.ndarray:
        pieces, offsets = self._pieces(texts)
        pieces = pieces.dictionary_encode()
        counts = np.fromiter(
            map(self._counter.count, pieces.dictionary.to_numpy(zero_copy_only=False)),
            np.int64,
        )
        return sum_segments(counts[pieces.indices.to_numpy()], offsets)

    def cut(self, text: str, size: int) -> Iterator[Chunk]:
        """Yield chunks of ``size`` characters, with enough overlap to identify the pieces at their boundaries."""
        overlap = 2 * self._reach + SPLITTER_MEMORY
        for start in range(0, len(text), size):
            before = text[max(0, start - overlap) : start]
            body = text[start : start + size]
            after = text[start + size : start + size + overlap]
            yield Chunk(
                before + body + after,
                len(before.encode()),
                len((before + body).encode()),
            )

    def state_maps(self, chunks: Iterable[Chunk]) -> list[list[Passage]]:
        """Return each chunk's possible transitions as (entry state, exit state, token count) tuples."""
        specials = {special.encode() for special in self._specials}
        count_piece = cache(
            lambda piece: 1 if piece in specials else self._counter.count(piece)
        )
        return [self._state_map(chunk, count_piece) for chunk in chunks]

    def _window_pieces(self, window: str) -> list[bytes]:
        parts = (
            re.split(f"({'|'.join(map(re.escape, self._specials))})", window)
            if self._specials
            else [window]
        )
        pieces, offsets = self._pieces(pa.array(parts))
        pieces_by_part = np.split(pieces.to_numpy(zero_copy_only=False), offsets[1:-1])
        pieces_by_part[1::2] = [[special.encode()] for special in parts[1::2]]
        return [piece for part_pieces in pieces_by_part for piece in part_pieces]

    def _state_map(
        self, chunk: Chunk, count_piece: Callable[[bytes], int]
    ) -> list[Passage]:
        """Compute the state map of one chunk.

        A boundary near the start of a piece snaps back to it, leaving a single state. Only long pieces are split.
        """
        pieces = self._window_pieces(chunk.window)
        transitions = self._counter.passages
        max_token_len = self._reach
        starts = [0, *accumulate(map(len, pieces))]
        first, last = (
            bisect_right(starts, boundary) - 1
            for boundary in (chunk.entry_at, chunk.exit_at)
        )
        entry_pos = chunk.entry_at - starts[first]
        exit_pos = chunk.exit_at - starts[last]
        if entry_pos > max_token_len and first == last:
            return list(transitions(pieces[first], entry_pos, exit_pos, max_token_len))
        heads = (
            transitions(pieces[first], entry_pos, None, max_token_len)
            if entry_pos > max_token_len
            else _EMPTY_STATE_MAP
        )
        tails = (
            list(transitions(pieces[last], None, exit_pos, max_token_len))
            if exit_pos > max_token_len
            else _EMPTY_STATE_MAP
        )
        n_middle = sum(
            map(count_piece, pieces[first + (entry_pos > max_token_len) : last])
        )
        return [
            (src, dst, n_head + n_middle + n_tail)
            for src, _, n_head in heads
            for _, dst, n_tail in tails
        ]


def compose(earlier: Sequence[Passage], later: Sequence[Passage]) -> list[Passage]:
    """Compose the state maps of two adjacent chunks. The operation is associative."""
    later_by_src = defaultdict(list)
    for src, dst, n_tokens in later:
        later_by_src[src].append((dst, n_tokens))
    return [
        (src, dst, n_earlier + n_later)
        for src, mid, n_earlier in earlier
        for dst, n_later in later_by_src[mid]
    ]


def _serialize_state_map(state_map: Sequence[Passage]) -> bytes:
    return np.array(state_map, "<i8").tobytes()


def _deserialize_state_map(content: bytes) -> list[Passage]:
    return np.frombuffer(content, "<i8").reshape(-1, 3).tolist()


def _composed(maps: DataFrame, max_chunks: int) -> DataFrame:
    """Tree-reduce each row's state maps to a token count. A total needs only the up-sweep of a prefix scan."""

    def compose_groups(groups: pa.Array) -> pa.Array:
        return pa.array(
            [
                _serialize_state_map(
                    reduce(compose, map(_deserialize_state_map, group.as_py()))
                )
                for group in groups
            ],
            pa.binary(),
        )

    def extract_counts(final_maps: pa.Array) -> pa.Array:
        return pa.array(
            [
                n_tokens
                for [(_, _, n_tokens)] in map(
                    _deserialize_state_map, final_maps.to_pylist()
                )
            ],
            pa.int64(),
        )

    sorted_maps = array_sort(collect_list(struct("chunk_no", "state_map")))[
        "state_map"
    ].alias("state_map")
    while max_chunks > 1:
        groups = maps.groupBy(
            "row", expr(f"chunk_no div {MAPS_PER_GROUP}").alias("chunk_no")
        ).agg(sorted_maps)
        maps = groups.withColumn(
            "state_map", arrow_udf(compose_groups, "binary")("state_map")
        )
        max_chunks = -(-max_chunks // MAPS_PER_GROUP)
    return maps.select(
        "row", arrow_udf(extract_counts, "bigint")("state_map").alias("n_tokens")
    )


def count_tokens(
    docs: DataFrame, tokenizer_file: str, chunk_size: int = 1 << 16
) -> DataFrame:
    """Return ``doc_id``, ``n_bytes`` and ``n_tokens`` for each text, without truncating or adding special tokens.

    The input is scanned once. Texts of up to ``chunk_size`` bytes are counted during the scan. Longer ones are split
    into chunks of that many characters and repartitioned, and the chunks' state maps are composed, which gives the
    same counts. Chunking is disabled if the tokenizer's special tokens can overlap.

    A null text is treated as empty and has no tokens. Null ids and duplicate rows are preserved,
    other columns are ignored, and empty input gives an empty result.
    """
    spark = docs.sparkSession
    tokenizer = spark.sparkContext.broadcast(
        CompiledTokenizer(read_definition(spark, tokenizer_file))
    )
    texts = docs.select("doc_id", sanitized_text()).selectExpr(
        "struct(doc_id, bigint(octet_length(text)) as n_bytes, monotonically_increasing_id() as row_no) as row",
        "text",
    )
    row_type = texts.schema["row"].dataType.simpleString()

    def count_or_chunk(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        for batch in slice_text_batches(batches):
            is_long = (
                pc.binary_length(batch["text"]).to_numpy() > chunk_size
            ) & tokenizer.value.can_cut
            if len(short_rows := batch.filter(~is_long)):
                yield short_rows["row"], tokenizer.value.count(short_rows["text"]), *[
                    pa.nulls(len(short_rows))
                ] * 4
            for i in np.flatnonzero(is_long).tolist():
                chunks = list(tokenizer.value.cut(batch["text"][i].as_py(), chunk_size))
                yield batch["row"].take([i] * len(chunks)), pa.nulls(
                    len(chunks)
                ), range(len(chunks)), *zip(*chunks)

    def compute_state_maps(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        for batch in batches:
            maps = tokenizer.value.state_maps(
                Chunk(**fields) for fields in batch.select(Chunk._fields).to_pylist()
            )
            yield batch["row"], batch["chunk_no"], list(map(_serialize_state_map, maps))

    schema = f"row {row_type}, n_tokens bigint, chunk_no bigint, window string, entry_at int, exit_at int"
    parts = stored(map_batches(texts, count_or_chunk, schema))
    counts = parts.filter("chunk_no is null").select("row", "n_tokens")
    if max_chunks := parts.agg(F.max("chunk_no") + 1).first()[0]:
        chunks = parts.filter("chunk_no is not null").repartition(
            get_shuffle_partitions(spark), "row", "chunk_no"
        )
        maps = map_batches(
            chunks,
            compute_state_maps,
            f"row {row_type}, chunk_no bigint, state_map binary",
        )
        counts = counts.unionByName(_composed(maps, max_chunks))
    return counts.select("row.doc_id", "row.n_bytes", "n_tokens")

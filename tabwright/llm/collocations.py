"""Collocation mining with exact n-gram counts over a whole corpus.

The text is read once and encoded as blocks of frequency-ranked word ids. Adjacent id pairs are counted in a tiled
matrix. Frequent pairs are then ranked and replace their words, and pairing them with the next word counts the phrases
that are one word longer. A phrase is never more frequent than its parts (the Apriori property), so none are missed.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    array_min,
    arrays_zip,
    coalesce,
    col,
    count,
    expr,
    inline,
    lit,
    make_valid_utf8,
    monotonically_increasing_id,
    octet_length,
    when,
)

from tabwright.llm.batches import (
    Columns,
    map_batches,
    slice_text_batches,
    sanitized_text,
)
from tabwright.llm.block_lookup import MISSING_ID, Block, iter_blocks, map_with_ids
from tabwright.llm.packed_counts import (
    LARGE_ROW_PARQUET_OPTIONS,
    compress_ints,
    decompress_ints,
)
from tabwright.llm.pair_tiles import Pairs, Tiling
from tabwright.llm.word_scan import build_byte_mask, scan_words
from tabwright.operators.running_totals import running_totals
from tabwright.runtime import ScratchTables, stored, union_all

_PHRASE_DELIMITERS = b".,;:!?\n\x0b\x0c\r"
BREAKS = build_byte_mask(_PHRASE_DELIMITERS)
SEPARATORS = build_byte_mask(_PHRASE_DELIMITERS + b" \t")
UNKNOWN_LANGUAGE = "und"
MAX_SCORE = 1_000_000
_WORD_BLOCK_SCHEMA = "keys array<string>, ns array<bigint>, places binary"
_ID_BLOCK_SCHEMA = "block_no bigint, phrases binary, last_words binary"


def _build_word_blocks(batches: Iterable[pa.RecordBatch]) -> Iterator[Columns]:
    """Encode each text slice as its distinct "word lang" keys, their counts, and a sequence of key indices."""
    for docs in slice_text_batches(batches):
        scanned = scan_words(docs["text"], SEPARATORS)
        words = scanned.words.dictionary_encode()
        langs = docs["lang"].dictionary_encode()
        doc_indices = scanned.text_nos()
        n_langs = len(langs.dictionary)
        word_lang_codes = (
            words.indices.to_numpy().astype(np.int64) * n_langs
            + langs.indices.to_numpy()[doc_indices]
        )
        word_lang_codes = pa.array(word_lang_codes).dictionary_encode()
        word_codes, lang_codes = np.divmod(
            word_lang_codes.dictionary.to_numpy(), n_langs
        )
        terms = words.dictionary.take(word_codes).cast(langs.dictionary.type)
        keys = pc.binary_join_element_wise(
            terms, langs.dictionary.take(lang_codes), pa.scalar(" ", terms.type)
        )

        key_indices = word_lang_codes.indices.to_numpy()
        segment_ids = (
            np.searchsorted(np.flatnonzero(BREAKS[scanned.content]), scanned.starts)
            + doc_indices
        )
        delimited_indices = np.insert(
            key_indices, np.flatnonzero(np.diff(segment_ids)) + 1, MISSING_ID
        )
        list_columns = [
            pa.ListArray.from_arrays([0, len(keys)], values)
            for values in (keys, np.bincount(key_indices))
        ]
        yield *list_columns, [compress_ints(delimited_indices - MISSING_ID)]


def _unpack_ids(block: Block, column_name: str) -> np.ndarray:
    return decompress_ints(block[column_name].as_py()) + MISSING_ID


def _word_keys(block: Block) -> pa.DictionaryArray:
    key_indices = _unpack_ids(block, "places")
    return pa.DictionaryArray.from_arrays(
        key_indices, block["keys"].values, mask=key_indices == MISSING_ID
    )


def _find_phrase_extensions(block: Block) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return each position's phrase id, next word id, and whether both this phrase and the next are frequent."""
    phrases = _unpack_ids(block, "phrases")
    last_words = (
        _unpack_ids(block, "last_words") if block["last_words"].is_valid else phrases
    )
    return (
        phrases[:-1],
        last_words[1:],
        (phrases[:-1] != MISSING_ID) & (phrases[1:] != MISSING_ID),
    )


def _iter_candidate_pairs(batches: Iterable[pa.RecordBatch]) -> Pairs:
    for phrases, next_words, is_candidate in map(
        _find_phrase_extensions, iter_blocks(batches)
    ):
        yield phrases[is_candidate], next_words[is_candidate]


def _pair_keys(block: Block, n_words: int) -> pa.DictionaryArray:
    phrases, next_words, is_candidate = _find_phrase_extensions(block)
    return pa.array(
        phrases * n_words + next_words, mask=~is_candidate
    ).dictionary_encode()


def _build_next_length_block(block: Block, phrases: np.ndarray) -> Columns:
    """Build the block for the next length, keeping runs of adjacent frequent phrases with one separator after each."""
    is_frequent = np.pad(phrases != MISSING_ID, 1)
    has_neighbour = is_frequent[1:-1] & (is_frequent[:-2] | is_frequent[2:])
    keep_mask = has_neighbour | np.roll(has_neighbour, 1)

    def encode_column(ids: np.ndarray) -> list[bytes]:
        return [
            compress_ints(
                np.where(has_neighbour, ids, MISSING_ID)[keep_mask] - MISSING_ID
            )
        ]

    # A unigram is its own last word, so there is no need to store it twice.
    last_words = (
        encode_column(_find_phrase_extensions(block)[1])
        if "phrases" in block
        else [None]
    )
    return [block["block_no"].as_py()], encode_column(phrases), last_words


@dataclass(frozen=True)
class CollocationMiner:
    """Finds phrases of 2 to ``max_words`` words that occur at least ``min_count`` times in ``text``, per ``lang``.

    ASCII letters are lowercased, words are split on spaces and tabs, and phrases never span ``.,;:!?`` or a line break.
    Overlapping occurrences are all counted. For each phrase length, the most frequent entries are broadcast, up to
    ``head_bytes``, and the rest are joined. Neither ``head_bytes`` nor ``tiling`` affects the result.

    Null text is treated as empty and a null language as "und". Texts are never truncated and rows are not
    deduplicated. Other columns are ignored. Empty input produces no phrases.
    """

    min_count: int = 30
    max_words: int = 4
    absorbing_percent: int = 80
    head_bytes: int = 32 << 20
    tiling: Tiling = Tiling()

    def __post_init__(self) -> None:
        if self.max_words < 2 or self.min_count < 1:
            raise ValueError(
                "A phrase has at least two words, and occurs at least once."
            )

    def phrases(self, docs_df: DataFrame) -> DataFrame:
        """Return the scored phrases as ``(lang, phrase, a, l, r, n, score)``.

        ``a`` is the phrase count and ``n`` is the language's total word count. ``l`` and ``r`` count the left and right
        parts at the lowest-scoring split point (the first, on ties). ``score`` is their Dice coefficient
        ``2a / (l + r)`` in millionths, rounded down. A phrase is dropped if a longer frequent phrase containing it
        accounts for at least ``absorbing_percent`` of its occurrences.
        """
        with ScratchTables(docs_df.sparkSession) as scratch:
            totals_df, ranked_dfs = self._count(docs_df, scratch)
            candidates_df = union_all(self._spelled(ranked_dfs, scratch))
            filtered_df = candidates_df.join(
                self._absorbed(candidates_df), ["lang", "words"], "left_anti"
            )
            dice_expr = f"cast(a as decimal(28)) * {2 * MAX_SCORE} div (cast(starts[k] as decimal(28)) + ends[k + 1])"
            splits_expr = f"transform(sequence(0, size(words) - 2), k -> struct({dice_expr} as score, k))"
            scored_df = filtered_df.withColumns(
                {
                    "cut": array_min(expr(splits_expr)),
                    "phrase": array_join("words", " "),
                }
            )
            scored_df = scored_df.selectExpr(
                "lang",
                "phrase",
                "a",
                "starts[cut.k] as l",
                "ends[cut.k + 1] as r",
                "cut.score",
            )
            return stored(
                scratch.join(scored_df, totals_df, ["lang"]).select(
                    "lang", "phrase", "a", "l", "r", "n", "score"
                )
            )

    def best(self, docs_df: DataFrame, top_k: int) -> DataFrame:
        """Return the ``top_k`` phrases per language with their ``rank``, by score, then count, then UTF-8 byte order."""
        phrases_df = self.phrases(docs_df).withColumns(
            {"looseness": -col("score"), "rarity": -col("a")}
        )
        ranked_df = running_totals(
            phrases_df, ["lang"], ["looseness", "rarity", "phrase"], {"rank": lit(1)}
        )
        return ranked_df.filter(col("rank") <= top_k).select(
            "lang", "rank", "phrase", "a", "l", "r", "n", "score"
        )

    def _count(
        self, docs_df: DataFrame, scratch: ScratchTables
    ) -> tuple[DataFrame, list[DataFrame]]:
        """Return the total word count per language and a ranked table of frequent n-grams for each length."""
        lang = make_valid_utf8(coalesce(col("lang"), lit(UNKNOWN_LANGUAGE))).alias(
            "lang"
        )
        blocks_df = map_batches(
            docs_df.select(lang, sanitized_text()),
            _build_word_blocks,
            _WORD_BLOCK_SCHEMA,
        )
        blocks_df = scratch.store(
            blocks_df.withColumn("block_no", monotonically_increasing_id()),
            LARGE_ROW_PARQUET_OPTIONS,
        )

        # Rare words only contribute to the totals, so collapse them into one null-key row per language.
        word_counts_df = (
            blocks_df.select(inline(arrays_zip("keys", "ns")))
            .groupBy("keys")
            .agg(F.sum("ns").alias("n"))
        )
        key = when(col("n") >= self.min_count, col("keys")).alias("key")
        lang = expr("substring(keys, instr(keys, ' ') + 1) as lang")
        word_counts_df = scratch.store(
            word_counts_df.groupBy(lang, key).agg(F.sum("n").alias("n"))
        )
        ranked_dfs = [
            self._ranked(
                word_counts_df.filter("key is not null"), octet_length("key"), scratch
            )
        ]

        n_words = ranked_dfs[0].count()
        get_keys = _word_keys
        while len(ranked_dfs) < self.max_words:
            n_phrases, n_occurrences = (
                ranked_dfs[-1].agg(count("*"), F.sum("n")).first()
            )
            if n_phrases * n_words >= 1 << 63:
                raise OverflowError(
                    f"{n_phrases:,} phrases by {n_words:,} words is too many pairs; raise min_count."
                )
            encoded_df = map_with_ids(
                blocks_df.drop("ns"),
                get_keys,
                ranked_dfs[-1],
                _build_next_length_block,
                _ID_BLOCK_SCHEMA,
            )
            previous_blocks_df = blocks_df
            blocks_df = scratch.store(encoded_df, LARGE_ROW_PARQUET_OPTIONS)
            scratch.free(previous_blocks_df)
            pairs_df = self.tiling.frequent_pairs(
                blocks_df,
                _iter_candidate_pairs,
                n_words,
                n_occurrences or 0,
                self.min_count,
            )
            ranked_dfs.append(self._ranked(scratch.store(pairs_df), lit(8), scratch))
            get_keys = partial(_pair_keys, n_words=n_words)
        return word_counts_df.groupBy("lang").agg(F.sum("n").alias("n")), ranked_dfs

    def _ranked(
        self, counts_df: DataFrame, key_bytes: Column, scratch: ScratchTables
    ) -> DataFrame:
        """Add a frequency-ranked ``id`` (0 for the most frequent key) and an ``in_head`` flag for keys to broadcast."""
        sum_exprs = {"place": lit(1), "n_bytes": key_bytes + 8}
        ranked_df = running_totals(
            counts_df.withColumn("rarity", -col("n")), [], ["rarity", "key"], sum_exprs
        )
        in_head = f"n_bytes <= {self.head_bytes} as in_head"
        return scratch.store(
            ranked_df.selectExpr(*counts_df.columns, "place - 1 as id", in_head)
        )

    @staticmethod
    def _spelled(
        ranked_dfs: list[DataFrame], scratch: ScratchTables
    ) -> Iterator[DataFrame]:
        """Decode phrase ids into words, yielding ``(id, lang, words, a, starts, ends)`` for each length from 2.

        ``starts[k]`` is the count of the prefix ending at word ``k``, and ``ends[k]`` of the suffix starting at it.
        """
        word_expr = "substring_index(key, ' ', 1)"
        n_words = max(ranked_dfs[0].count(), 1)
        vocab_df = ranked_dfs[0].selectExpr("id as word_id", f"{word_expr} as word")
        count_exprs = "array(n) as starts", "array(n) as ends"
        previous_df = ranked_dfs[0].selectExpr(
            "id", "lang", f"array({word_expr}) as words", *count_exprs
        )
        for pairs_df in ranked_dfs[1:]:
            ngrams_df = pairs_df.selectExpr(
                "id",
                "n as a",
                f"key div {n_words} as start_id",
                f"key % {n_words} as word_id",
            )
            ngrams_df = scratch.join(ngrams_df, vocab_df, ["word_id"])
            prefixes_df = previous_df.selectExpr(
                "id as start_id", "lang", "words", "starts"
            )
            ngrams_df = scratch.join(ngrams_df, prefixes_df, ["start_id"])
            ngrams_df = ngrams_df.withColumn("words", expr("array_append(words, word)"))
            ngrams_df = ngrams_df.withColumn(
                "rest", expr("slice(words, 2, size(words))")
            )
            ngrams_df = scratch.join(
                ngrams_df,
                previous_df.selectExpr("lang", "words as rest", "ends"),
                ["lang", "rest"],
            )
            count_exprs = (
                "array_append(starts, a) as starts",
                "array_prepend(ends, a) as ends",
            )
            previous_df = scratch.store(
                ngrams_df.selectExpr("id", "lang", "words", "a", *count_exprs)
            )
            yield previous_df

    def _absorbed(self, candidates_df: DataFrame) -> DataFrame:
        """Return ``(lang, words)`` for phrases that mostly occur inside a longer phrase.

        Checking one-word extensions is enough, as any intermediate phrase is at least as frequent as the longer one.
        """
        prefix_expr = "struct(slice(words, 1, size(words) - 1) as words, element_at(starts, -2) as inner)"
        suffix_expr = "struct(slice(words, 2, size(words)) as words, ends[1] as inner)"
        subphrases_df = candidates_df.filter("size(words) > 2").selectExpr(
            "lang", "a", f"inline(array({prefix_expr}, {suffix_expr}))"
        )
        is_absorbed = f"cast(a as decimal(28)) * 100 >= cast(inner as decimal(28)) * {self.absorbing_percent}"
        return subphrases_df.filter(is_absorbed).select("lang", "words")

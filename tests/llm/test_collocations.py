"""Test collocation mining against brute-force n-gram counts. All texts are synthetic."""

import random
import re
from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.sql.functions import col, lit

from tabwright import runtime
from tabwright.llm import jobs, jobs_sql
from tabwright.llm.collocations import CollocationMiner
from tabwright.llm.packed_counts import (
    MAX_KEYS_IN_MEMORY,
    compress_ints,
    decompress_ints,
)
from tabwright.llm.pair_tiles import Tiling
from tests.helpers import assert_matches_sql, assert_same_rows
from tests.llm.corpus import EDGE_CASE_TEXTS, documents

SAMPLE_PHRASES = [
    "New York",
    "by and large",
    "once upon a time",
    "ÉCOLE normale é",
    "ha ha ha ha ha",
    "x" * 300 + " 😀",
]


def generate_text_with_phrases(seed):
    rng = random.Random(seed)
    weights = dict.fromkeys(SAMPLE_PHRASES, 0.1) | {
        f"w{rank}": 1 / rank for rank in range(1, 61)
    }
    words = rng.choices(list(weights), list(weights.values()), k=150)
    return "".join(
        word + rng.choice([" "] * 20 + list("\t.,;:!?\n\x0b\x0c\r")) for word in words
    )


LANGUAGES = ["en", "en", "en", None, "und", "two words", ""]
ROWS = [(i, generate_text_with_phrases(i), LANGUAGES[i % 7]) for i in range(70)] + [
    (*row, "en") for row in EDGE_CASE_TEXTS
]
ROWS += [(1, "upon a", "en")] * 3 + [(2, "", "silent"), (3, "rare words only", "terse")]


def corpus(spark, rows):
    return documents(spark, rows).withColumns(
        {"lang": col("source"), "n": lit(1), "words": lit("extra")}
    )


def reference_collocations(rows, min_count, max_words):
    counts_by_lang = defaultdict(Counter)
    for _, text, lang in rows:
        for segment in re.split(
            r"[.,;:!?\x0A-\x0D]", (text or "").encode().lower().decode()
        ):
            words = re.findall(r"[^\x20\x09]+", segment)
            for length in range(1, max_words + 1):
                counts_by_lang["und" if lang is None else lang].update(
                    zip(*[words[i:] for i in range(length)])
                )
    for lang, counts in counts_by_lang.items():
        n_tokens = sum(count for words, count in counts.items() if len(words) == 1)
        candidates = {
            " ".join(words): count
            for words, count in counts.items()
            if len(words) > 1 and count >= min_count
        }
        for phrase, count in candidates.items():
            longer_counts = [
                n
                for longer, n in candidates.items()
                if longer != phrase and f" {phrase} " in f" {longer} "
            ]
            if 100 * max(longer_counts, default=0) < 80 * count:
                words = tuple(phrase.split(" "))
                split_counts = [
                    (counts[words[:k]], counts[words[k:]]) for k in range(1, len(words))
                ]
                left, right = min(
                    split_counts, key=lambda pair: 2_000_000 * count // sum(pair)
                )
                yield lang, phrase, count, left, right, n_tokens, 2_000_000 * count // (
                    left + right
                )


def test_phrases_match_reference_implementation(spark):
    expected = list(reference_collocations(ROWS, 4, 5))
    assert {"once upon a time", "ha ha ha ha ha"} <= {row[1] for row in expected}
    assert "once upon" not in {row[1] for row in expected}
    assert_same_rows(
        CollocationMiner(min_count=4, max_words=5)
        .phrases(corpus(spark, ROWS))
        .collect(),
        expected,
    )


def test_ranking_matches_reference_with_small_tiles_and_broadcast_disabled(
    spark, monkeypatch
):
    monkeypatch.setattr(runtime, "MAX_BROADCAST_ROWS", 0)
    miner = CollocationMiner(
        min_count=4, head_bytes=100, tiling=Tiling(side_bits=2, dense_reach=3)
    )
    by_lang = defaultdict(list)
    for lang, *row in sorted(
        reference_collocations(ROWS, 4, 4),
        key=lambda row: (-row[6], -row[2], row[1].encode()),
    ):
        by_lang[lang].append((lang, len(by_lang[lang]) + 1, *row))
    expected = [row for ranking in by_lang.values() for row in ranking[:150]]
    assert_same_rows(miner.best(corpus(spark, ROWS), 150).collect(), expected)


def test_counts_all_pairs_when_task_exceeds_in_memory_key_limit(spark):
    width, n_pairs = 9000, MAX_KEYS_IN_MEMORY * 3 // 4

    def generate_pairs(batches):
        for seed in (seed for batch in batches for seed in batch["id"].to_pylist()):
            yield np.random.default_rng(seed).integers(width, size=(2, n_pairs))

    blocks = spark.range(3, numPartitions=1)
    left, right = np.concatenate(
        list(generate_pairs(blocks.toArrow().to_batches())), axis=1
    )
    keys, counts = np.unique(left * width + right, return_counts=True)
    actual = Tiling().frequent_pairs(
        blocks, generate_pairs, width, 3 * n_pairs, min_count=3
    )
    assert dict(actual.collect()) == dict(zip(keys[counts >= 3], counts[counts >= 3]))


@pytest.mark.parametrize("numbers", [[], [0], [-(2**63), 2**63 - 1, -1, 300]])
def test_int_compression_round_trips(numbers):
    assert (
        decompress_ints(compress_ints(np.array(numbers, np.int64))).tolist() == numbers
    )


@pytest.mark.parametrize("rows", [[], [(1, None, None), (2, "too few words", "en")]])
def test_returns_empty_result_without_frequent_phrases(spark, rows):
    assert CollocationMiner(max_words=3).best(corpus(spark, rows), 5).collect() == []


def test_job_matches_reference_sql(spark, small_tables):
    assert_matches_sql(
        jobs.collocations(spark, small_tables), jobs_sql.COLLOCATIONS, small_tables
    )

"""Compare benchmark decontamination with a naive word-by-word search. All test texts are synthetic."""

import re
from collections import defaultdict
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tabwright.llm import jobs, jobs_sql
from tabwright.llm.decontamination import (
    SEPARATORS,
    WINDOWS_PER_PASSAGE,
    Decontaminator,
)
from tabwright.llm.word_scan import scan_words
from tabwright.llm.wu_manber import WuManber
from tabwright.runtime import create_local_df
from tests.helpers import assert_matches_sql, assert_same_rows
from tests.llm.corpus import EDGE_CASE_TEXTS, documents, generate_text

LONG_BENCHMARK_ITEM = generate_text(50, 2 * WINDOWS_PER_PASSAGE + 12).split()
BENCHMARK_ITEMS = [
    ("9", generate_text(1, 30)),
    ("10", generate_text(1, 14) + " " + generate_text(2, 5)),
    ("10", "Short, ÉCOLE item!"),
    ("lone", "ONE"),
    ("lone", "ONE"),
    ("long", " ".join(LONG_BENCHMARK_ITEM)),
    ("echo", "la " * 12),
    (None, generate_text(3, 10)),
    ("blank", "?!"),
    ("absent", None),
]
DOCS = [
    *EDGE_CASE_TEXTS,
    (20, generate_text(1, 30).upper().replace(" ", "_-")),
    (21, f"é😀 {generate_text(1, 12)} gap {generate_text(1, 10)}."),
    (22, generate_text(1, 9)),
    (23, generate_text(1, 30).split(" ", 9)[9][:40]),
    (24, "a short\tÉCOLE (item) and a short école item, one one"),
    (
        25,
        " ".join(
            LONG_BENCHMARK_ITEM[WINDOWS_PER_PASSAGE - 5 : WINDOWS_PER_PASSAGE + 20]
        ),
    ),
    (26, "x " + " ".join(LONG_BENCHMARK_ITEM)),
    (27, "la " * 400),
    (None, generate_text(3, 11) + " one"),
    (None, generate_text(3, 11) + " one"),
]


def benchmark(spark, items):
    return create_local_df(spark, items, "item_id string, text string")


def split_normalized_words(text):
    return re.findall(
        r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (text or "").encode().lower().decode()
    )


def reference_contamination_report(docs, items, window):
    item_ids_by_ngram = defaultdict(set)
    for item_id, text in items:
        words = split_normalized_words(text)
        for start in range(max(len(words) - window + 1, bool(words))):
            item_ids_by_ngram[tuple(words[start : start + window])].add(item_id)
    for doc_id, text in docs:
        words, hits, item_ids = split_normalized_words(text), set(), set()
        for length in {len(ngram) for ngram in item_ids_by_ngram}:
            for start in range(len(words) - length + 1):
                if matched_ids := item_ids_by_ngram.get(
                    tuple(words[start : start + length])
                ):
                    hits |= set(range(start, start + length))
                    item_ids |= matched_ids
        spans = zip(
            sorted(i for i in hits if i - 1 not in hits),
            sorted(i + 1 for i in hits if i + 1 not in hits),
        )
        yield doc_id, len(words), len(hits), sorted(item_ids - {None}), list(spans)


@settings(deadline=None)
@given(
    st.integers(1, 7),
    st.lists(st.integers(0, 2), min_size=7),
    st.lists(st.integers(0, 3), max_size=300),
)
def test_wu_manber_matches_brute_force_search(length, symbols, text):
    starts = {
        tuple(symbols[start : start + length]): start
        for start in range(len(symbols) - length + 1)
    }
    text = text * 3
    matches = WuManber(np.array(symbols), np.array(list(starts.values())), length).find(
        np.array(text, int)
    )
    windows = [tuple(text[pos : pos + length]) for pos in range(len(text))]
    expected = [
        (pos, i)
        for pos, window in enumerate(windows)
        for i, pattern in enumerate(starts)
        if window == pattern
    ]
    assert sorted(zip(*matches)) == expected


@settings(deadline=None)
@given(st.lists(st.text("aZ9 ,é😀", max_size=6), min_size=3), st.integers(0, 2))
def test_scan_words_handles_sliced_batches(texts, offset):
    scanned = scan_words(pa.array(texts)[offset:], SEPARATORS)
    actual = [
        scanned.words[start:end].to_pylist() for start, end in pairwise(scanned.offsets)
    ]
    assert actual == [split_normalized_words(text) for text in texts[offset:]]


def test_shift_table_skips_most_of_unrelated_text():
    rng = np.random.default_rng(0)
    matcher = WuManber(rng.integers(5000, size=2009), np.arange(2000), 10)
    candidates, n_visited = matcher.stops(rng.integers(5000, size=100_000))
    assert n_visited < 16_000 and len(candidates) < 2000


@pytest.mark.parametrize(
    "window, volume_bytes", [(10, 1 << 20), (10, 20_000), (3, 1 << 20)]
)
def test_report_matches_reference(spark, window, volume_bytes):
    report = Decontaminator(
        benchmark(spark, BENCHMARK_ITEMS), window, volume_bytes
    ).report(documents(spark, DOCS))
    rows = [(*row[:4], [span[:2] for span in row.spans]) for row in report.collect()]
    assert_same_rows(
        rows, reference_contamination_report(DOCS, BENCHMARK_ITEMS, window)
    )


def test_windows_do_not_cross_document_boundaries(spark):
    docs = documents(
        spark, [(1, "alpha beta"), (2, "gamma"), (3, "al"), (4, "pha beta gamma")]
    ).coalesce(1)
    report = Decontaminator(benchmark(spark, [("1", "alpha beta gamma")])).report(docs)
    assert [(row.n_words, row.n_hit) for row in report.collect()] == [
        (2, 0),
        (1, 0),
        (1, 0),
        (3, 0),
    ]


def test_redact_and_drop_preserve_other_columns(spark):
    docs = documents(spark, DOCS)
    decontaminator = Decontaminator(benchmark(spark, BENCHMARK_ITEMS))
    redacted_df, clean_df = decontaminator.redact(
        docs, "#"
    ), decontaminator.drop_contaminated(docs)
    assert redacted_df.dtypes == clean_df.dtypes == docs.dtypes
    texts = {row.doc_id: row.text for row in redacted_df.collect()}
    assert (texts[1], texts[20], texts[21]) == (None, "#", "é😀 # gap #.")
    assert texts[24] == "a #) and a short école item, #"
    expected = [
        doc
        for doc, report in zip(
            DOCS, reference_contamination_report(DOCS, BENCHMARK_ITEMS, 10)
        )
        if not report[2]
    ]
    assert_same_rows(clean_df.select("doc_id", "text").collect(), expected)


def test_empty_tables(spark):
    assert (
        Decontaminator(benchmark(spark, BENCHMARK_ITEMS))
        .report(documents(spark, []))
        .collect()
        == []
    )
    report = Decontaminator(benchmark(spark, [])).report(
        documents(spark, [(1, "some words"), (2, None)])
    )
    assert_same_rows(report.collect(), [(1, 2, 0, [], []), (2, 0, 0, [], [])])


@pytest.mark.parametrize("docs", [DOCS, []], ids=["odd rows", "no rows"])
def test_item_report_counts_matching_documents(spark, docs):
    doc_ids_by_item = {
        item_id: [] for item_id, _ in BENCHMARK_ITEMS if item_id is not None
    }
    for doc_id, _, _, item_ids, *_ in reference_contamination_report(
        docs, BENCHMARK_ITEMS, 10
    ):
        for item_id in item_ids:
            doc_ids_by_item[item_id].append(doc_id)
    expected = [
        (item_id, len(ids), min(set(ids) - {None}, default=None))
        for item_id, ids in doc_ids_by_item.items()
    ]
    assert_same_rows(
        Decontaminator(benchmark(spark, BENCHMARK_ITEMS))
        .item_report(documents(spark, docs))
        .collect(),
        expected,
    )


def test_item_and_document_reports_have_equal_leak_counts(spark, small_tables):
    n_leaks = (
        jobs.leaked_items(spark, small_tables).groupBy().sum("n_documents").first()[0]
    )
    assert (
        0
        < n_leaks
        == jobs.benchmark_leaks(spark, small_tables).groupBy().sum("n_items").first()[0]
    )


def test_job_matches_sql(spark, small_tables):
    leaks_df = jobs.benchmark_leaks(spark, small_tables)
    assert_matches_sql(leaks_df, jobs_sql.BENCHMARK_LEAKS, small_tables)
    redacted_df = jobs.redacted_documents(spark, small_tables).filter(
        "contains(text, '[removed]')"
    )
    assert 0 < redacted_df.count() == leaks_df.filter("contaminated").count()

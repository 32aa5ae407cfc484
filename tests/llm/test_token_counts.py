import json
import random
from functools import reduce
from pathlib import Path

import pyarrow as pa
import pytest
from tokenizers import Tokenizer

from tabwright.llm import jobs
from tabwright.llm.tables import DOCUMENTS
from tabwright.llm.token_counts import CompiledTokenizer, compose, count_tokens
from tabwright.llm.tokenizer_files import tokenizer_path
from tabwright.llm.transducers import BpeTokenCounter
from tests.helpers import assert_same_rows, read_rows
from tests.llm.corpus import EDGE_CASE_TEXTS, documents

# Fragments that exercise special cases in the pre-tokenizer regex and the BPE merges.
FRAGMENTS = [
    *"'''stmdrvle   \n\ta1!=é٣\u00a0\u2003\x1c\x85😀中",
    "re",
    "ll",
    "aaa",
    "====",
    "the",
    "<|endoftext|>",
]


@pytest.fixture(scope="module")
def path():
    return tokenizer_path(jobs.COUNTING_TOKENIZER)


@pytest.fixture(scope="module")
def library_count(path):
    tokenizer = Tokenizer.from_file(path)
    return lambda text: len(tokenizer.encode(text or "", add_special_tokens=False))


def generate_edge_case_texts(n_texts, max_fragments):
    rng = random.Random(0)
    return [
        "".join(rng.choices(FRAGMENTS, k=rng.randint(0, max_fragments)))
        for _ in range(n_texts)
    ]


def test_transducer_counts_match_tokenizers_library(path, library_count):
    unicode_samples = [
        f"a{chr(codepoint)}1 {chr(codepoint)}"
        for codepoint in range(1, 0x110000, 997)
        if not 0xD800 <= codepoint < 0xE000
    ]
    texts = generate_edge_case_texts(5000, 14) + unicode_samples
    counts = CompiledTokenizer(Path(path).read_text()).count(pa.array(texts))
    assert counts.tolist() == list(map(library_count, texts))


def test_transition_cache_eviction_preserves_counts(path, library_count):
    counter = BpeTokenCounter(
        json.loads(Path(path).read_text())["model"]["merges"], max_transitions=5
    )
    pretokens = [" internationalization", "a" * 301, "=" * 77, " überschwänglich"] * 2
    assert [counter.count(pretoken.encode()) for pretoken in pretokens] == list(
        map(library_count, pretokens)
    )


@pytest.mark.parametrize("chunk_size", [11, 1 << 16])
def test_counts_are_independent_of_chunk_boundaries(
    spark, path, library_count, chunk_size
):
    rows = EDGE_CASE_TEXTS + list(enumerate(generate_edge_case_texts(200, 80)))
    counts = count_tokens(documents(spark, rows), path, chunk_size)
    assert_same_rows(
        counts.collect(),
        [
            (doc_id, len((text or "").encode()), library_count(text))
            for doc_id, text in rows
        ],
    )


def generate_unsplittable_texts():
    """Return runs of one character class, which the pre-tokenizer does not split, and concatenations of such runs."""
    rng = random.Random(1)
    runs = [
        unit * (700 // len(unit))
        for unit in ("x", "ab", "=", "0", " ", "\n", "中", "ÃÂ", "<|endoftext|>")
    ]
    runs += [
        "".join(rng.choices(alphabet, k=900))
        for alphabet in ("etaoinshr", "0123456789", "-=_.", "é中文😀")
    ]
    return runs + [
        "".join(run[: rng.randrange(500)] for run in rng.sample(runs, 4))
        for _ in range(12)
    ]


@pytest.mark.parametrize("chunk_size", [7, 131, 400])
def test_state_map_composition_is_associative_even_within_a_pretoken(
    path, library_count, chunk_size
):
    def tree_reduce(state_maps):
        middle = len(state_maps) // 2
        return (
            compose(tree_reduce(state_maps[:middle]), tree_reduce(state_maps[middle:]))
            if middle
            else state_maps[0]
        )

    tokenizer = CompiledTokenizer(Path(path).read_text())
    for text in generate_unsplittable_texts() + [
        "".join(generate_edge_case_texts(60, 30))
    ]:
        state_maps = tokenizer.state_maps(tokenizer.cut(text, chunk_size))
        assert (
            reduce(compose, state_maps)
            == tree_reduce(state_maps)
            == [(0, 0, library_count(text))]
        )


def test_chunk_without_whitespace_has_token_count_per_entry_state(path, library_count):
    tokenizer = CompiledTokenizer(Path(path).read_text())
    _, middle_map, _ = tokenizer.state_maps(tokenizer.cut("x" * 3000, 1000))
    assert len({entry_state for entry_state, _, _ in middle_map}) > 1
    assert all(
        abs(n_tokens - library_count("x" * 1000)) <= 4 for _, _, n_tokens in middle_map
    )


def test_input_is_scanned_once(spark, path):
    rows_read = spark.sparkContext.accumulator(0)

    def count_rows(batches):
        for batch in batches:
            rows_read.add(len(batch))
            yield batch

    docs = documents(spark, EDGE_CASE_TEXTS).select("doc_id", "text")
    assert (
        len(count_tokens(docs.mapInArrow(count_rows, docs.schema), path).collect())
        == rows_read.value
        == len(EDGE_CASE_TEXTS)
    )


def test_empty_table_and_unsupported_tokenizer(spark, path):
    assert count_tokens(documents(spark, []), path).collect() == []
    with pytest.raises(ValueError, match="byte-level"):
        count_tokens(documents(spark, []), tokenizer_path(jobs.PACKING_TOKENIZER))


def test_job_flags_documents_over_the_limit(spark, small_tables, library_count):
    counts = [
        (row["doc_id"], library_count(row["text"]))
        for row in read_rows(small_tables, DOCUMENTS)
    ]
    actual = jobs.token_counts(spark, small_tables).drop("n_bytes").collect()
    assert_same_rows(
        actual, [(doc_id, count, count > 1024) for doc_id, count in counts]
    )

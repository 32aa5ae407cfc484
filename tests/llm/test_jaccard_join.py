import random
from fractions import Fraction
from itertools import combinations, pairwise

import numpy as np
import pytest

from tabwright import runtime
from tabwright.llm import jaccard_join, jobs, jobs_sql
from tabwright.llm.components import connected_components
from tabwright.llm.jaccard_join import JaccardJoin
from tabwright.llm.link_bounds import slack_band
from tabwright.runtime import create_local_df
from tests.helpers import assert_matches_sql, assert_same_rows
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    split_lowercase_words,
    generate_text,
)


def brute_force_jaccard_join(rows, width, threshold):
    tokenized = [split_lowercase_words(text) for _, text in rows]
    shingles = [
        {
            tuple(words[i : i + width])
            for i in range(max(len(words) - width, 0) + 1)
            if words
        }
        for words in tokenized
    ]
    components = [{i} for i in range(len(rows))]
    n_links = [0] * len(rows)
    for left, right in combinations(range(len(rows)), 2):
        overlap = len(shingles[left] & shingles[right])
        if overlap and overlap >= Fraction(str(threshold)) * (
            len(shingles[left]) + len(shingles[right]) - overlap
        ):
            n_links[left], n_links[right] = n_links[left] + 1, n_links[right] + 1
            if components[left] is not components[right]:
                components[left] |= components[right]
                for member in components[right]:
                    components[member] = components[left]
    min_ids = [
        min((rows[i][0] for i in members if rows[i][0] is not None), default=None)
        for members in components
    ]
    return [
        (row[0], len(shingle_set), min_id, degree)
        for row, shingle_set, min_id, degree in zip(rows, shingles, min_ids, n_links)
    ]


def build_near_duplicate_corpus():
    """Build near-duplicate groups above and below the threshold, a similarity chain, and boilerplate-heavy texts."""
    rng, texts = random.Random(0), []
    for group_id, (n_copies, n_words) in enumerate(
        [(150, 120), (30, 400), (12, 40), *[(3, 90)] * 20, (8, 9)]
    ):
        for _ in range(n_copies):
            words = generate_text(100 + group_id, n_words).split()[
                : n_words - rng.randint(0, n_words // 8)
            ]
            for _ in range(rng.randint(0, 2)):
                words[rng.randrange(len(words))] = f"edit{rng.randrange(3)}"
            texts.append(" ".join(words))
    texts += [
        " ".join(generate_text(1, 400).split()[start : start + 100])
        for start in range(0, 200, 4)
    ]
    texts += [
        f"{generate_text(2, 60)} {generate_text(500 + i, i % 20)}" for i in range(80)
    ]
    texts += [
        " ".join(generate_text(3, 30).split()[:n_words]) for n_words in range(1, 25)
    ]
    texts += [generate_text(4, 20)] * 250 + [
        generate_text(i, 30, vocabulary=2) for i in range(40)
    ]
    rng.shuffle(texts)
    return list(enumerate(texts, 100)) + EDGE_CASE_TEXTS


@pytest.mark.parametrize(
    "join, max_broadcast_rows",
    [
        (JaccardJoin(3, 0.9, block_size=16), 10_000),
        (JaccardJoin(5, 0.8, n_counters=64), 0),
    ],
    ids=["small blocks", "coarse order and no broadcasts"],
)
def test_components_match_brute_force_join(
    spark, many_partitions, monkeypatch, join, max_broadcast_rows
):
    monkeypatch.setattr(runtime, "MAX_BROADCAST_ROWS", max_broadcast_rows)
    rows = build_near_duplicate_corpus()
    assert_same_rows(
        join.components(documents(spark, rows)).collect(),
        brute_force_jaccard_join(rows, join.width, join.threshold),
    )


def test_deduplicate_keeps_one_row_per_component_when_all_shingles_are_hot_keys(spark):
    near_duplicates = [(i, f"{generate_text(0, 50)} end{i}") for i in range(100, 1400)]
    docs = documents(spark, near_duplicates + EDGE_CASE_TEXTS)
    deduped_df = JaccardJoin().deduplicate(docs)
    assert deduped_df.dtypes == docs.dtypes
    expected = {near_duplicates[0], *EDGE_CASE_TEXTS} - {
        (5, "one"),
        (None, generate_text(8, 40)),
    }
    assert_same_rows(deduped_df.select("doc_id", "text").collect(), expected)


@pytest.fixture
def tiles_per_pass(monkeypatch):
    counts, make_tiles = [], jaccard_join._tiles

    def tiles_spy(*args, **kwargs):
        tiles = make_tiles(*args, **kwargs)
        counts.append(tiles.filter("side = 0").count())
        return tiles

    monkeypatch.setattr(jaccard_join, "_tiles", tiles_spy)
    return counts


def test_second_pass_finds_links_missed_by_probe(spark, tiles_per_pass):
    # Each text links only within its pair, but shared boilerplate puts them all in the same candidate group.
    paired_texts = [
        f"{generate_text(5, 100)} {generate_text(900 + i // 2, 6)} end{i}"
        for i in range(80)
    ]
    rows = list(
        enumerate([text for _, text in build_near_duplicate_corpus()] + paired_texts)
    )
    deduped_df = JaccardJoin(3, 0.9, block_size=2).deduplicate(documents(spark, rows))
    assert sorted(row.doc_id for row in deduped_df.collect()) == sorted(
        {row[2] for row in brute_force_jaccard_join(rows, 3, 0.9)}
    )
    assert len(tiles_per_pass) == 2 and all(tiles_per_pass)


def test_deduplicate_tile_count_scales_linearly_with_near_duplicates(
    spark, tiles_per_pass
):
    n_copies, block_size = 4000, 20
    near_duplicates = [(i, f"{generate_text(0, 50)} end{i}") for i in range(n_copies)]
    deduped_df = JaccardJoin(block_size=block_size).deduplicate(
        documents(spark, near_duplicates)
    )
    assert [row.doc_id for row in deduped_df.collect()] == [0]
    assert sum(tiles_per_pass) <= n_copies // block_size


def test_links_in_large_groups_are_exact_when_centre_bounds_resolve_only_some_pairs(
    spark, tiles_per_pass
):
    rows = build_near_duplicate_corpus()
    components_df = JaccardJoin(3, 0.9, block_size=2).components(documents(spark, rows))
    assert_same_rows(components_df.collect(), brute_force_jaccard_join(rows, 3, 0.9))
    assert len(tiles_per_pass) == 2 and all(tiles_per_pass)


def test_links_between_highly_similar_documents_are_counted_without_pairwise_comparison(
    spark, tiles_per_pass
):
    n_rows, n_texts = 4000, 3000
    near_duplicates = [
        (i, f"{generate_text(0, 50)} end{i % n_texts}") for i in range(n_rows)
    ]
    components_df = JaccardJoin(block_size=20).components(
        documents(spark, near_duplicates)
    )
    assert sorted(components_df.collect()) == [
        (i, 47, 0, n_rows - 1) for i in range(n_rows)
    ]
    assert sum(tiles_per_pass) == 0


def test_pages_sharing_a_template_avoid_all_pairs_comparison(spark, tiles_per_pass):
    n_pages, block_size = 3000, 20
    pages = [
        (i, generate_text(0, 102) + "".join(f" own{i}x{j}" for j in range(9 + i % 3)))
        for i in range(n_pages)
    ]
    docs = documents(spark, [*pages, (n_pages, pages[7][1] + " more")])
    join = JaccardJoin(3, 0.9, block_size=block_size)
    assert sorted(join.components(docs).filter("n_links > 0").collect()) == [
        (7, 110, 7, 1),
        (n_pages, 111, 7, 1),
    ]
    assert join.deduplicate(docs).count() == n_pages
    assert max(tiles_per_pass) <= 3 * n_pages // block_size


def test_template_only_document_links_to_templated_pages(spark):
    rows = [
        (i, f"{generate_text(0, 102)} {generate_text(i + 1, i % 14)}")
        for i in range(140)
    ]
    assert_same_rows(
        JaccardJoin(3, 0.9).components(documents(spark, rows)).collect(),
        brute_force_jaccard_join(rows, 3, 0.9),
    )


@pytest.mark.parametrize("part, whole", [(1, 3), (4, 5), (1, 1)])
def test_slack_bands_have_no_false_positives(part, whole):
    sets = [
        set(subset) for size in range(1, 8) for subset in combinations(range(7), size)
    ]
    for centre in map(np.arange, range(8)):
        bands = [
            slack_band(np.array(sorted(shingles)), centre, part, whole)
            for shingles in sets
        ]
        for (left, left_band), (right, right_band) in combinations(zip(sets, bands), 2):
            assert left_band + right_band < 0 or whole * len(
                left & right
            ) >= part * len(left | right)


def test_empty_table(spark):
    assert JaccardJoin().components(documents(spark, [])).collect() == []


def test_long_chain_and_star_graph_each_form_one_component(spark):
    chain = random.Random(0).sample(range(40), 40)
    edges = [*pairwise(chain), *[(999, leaf) for leaf in range(100, 200)], (5000, 5000)]
    roots = dict(
        connected_components(
            create_local_df(spark, edges, "left bigint, right bigint")
        ).collect()
    )
    assert roots == dict.fromkeys(range(1, 40), 0) | dict.fromkeys(
        [*range(101, 200), 999], 100
    )


def test_job_matches_sql(spark, small_tables):
    assert_matches_sql(
        jobs.similar_documents(spark, small_tables),
        jobs_sql.SIMILAR_DOCUMENTS,
        small_tables,
    )

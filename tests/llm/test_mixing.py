from collections import Counter

import numpy as np
import pytest

from tabwright.llm import jobs
from tabwright.llm.mixing import mix_sources, allocate_budget, build_source_schedule
from tests.helpers import assert_same_rows
from tests.llm.corpus import EDGE_CASE_TEXTS, documents, generate_text, split_words


def test_allocate_budget_redistributes_excess_within_limits():
    assert allocate_budget(150, [5, 2, 1], [20, 60, 500]) == [20, 60, 70]
    assert allocate_budget(80, [5, 2, 1, 0, 3], [100, 100, 100, 100, 0]) == [
        50,
        20,
        10,
        0,
        0,
    ]
    assert allocate_budget(80, [1, 1], [10, 20]) == [10, 20]


def test_every_schedule_prefix_approximates_source_weights(spark):
    n_blocks = [3000, 0, 1234, 1, 765]
    slots = build_source_schedule(spark, n_blocks).toPandas().sort_values("slot")
    assert slots.slot.tolist() == list(range(5000))
    assert slots["rank"].tolist() == slots.groupby("source_no").cumcount().tolist()
    for source_no, target_blocks in enumerate(n_blocks):
        cumulative_blocks = np.cumsum(slots.source_no.to_numpy() == source_no)
        assert cumulative_blocks[-1] == target_blocks
        assert (
            np.abs(cumulative_blocks - np.arange(1, 5001) * target_blocks / 5000).max()
            < 6
        )


def test_mix_meets_targets_in_fixed_size_blocks_regardless_of_partitioning(
    spark, many_partitions
):
    rows = [
        (i, generate_text(i, 5 + i % 90), "hot" if i % 10 else "small")
        for i in range(100, 1100)
    ] + EDGE_CASE_TEXTS
    docs = documents(spark, [*rows, (5000, "without a weight", "other")])
    settings = {
        "weights": {"hot": 3, "small": 5, None: 1},
        "scale": 1.25,
        "max_epochs": 2,
        "block_size": 64,
    }
    mix = mix_sources(docs, **settings)
    ledger = mix.ledger().collect()
    assert_same_rows(
        ledger, mix_sources(docs.repartition(3), **settings).ledger().collect()
    )

    sizes = [(row[0], len(split_words(row[1]))) for row in rows] + [(5000, 3)]
    assert_same_rows([(row.doc_id, row.size) for row in ledger], sizes)
    assert all(0 <= row.taken <= 2 * row.size for row in ledger)
    small_target = 2 * sum(row.size for row in ledger if row.source == "small")
    remaining = 1.25 * sum(size for _, size in sizes) - small_target
    for source, target in {
        "small": small_target,
        "hot": 0.75 * remaining,
        None: 0.25 * remaining,
        "other": 0,
    }.items():
        source_rows = [row for row in ledger if row.source == source]
        assert {row.target for row in source_rows} == {target}
        assert sum(row.taken for row in source_rows) == round(target)
    assert all(row.taken >= row.size for row in ledger if row.source == "hot")

    spans = mix.spans.toPandas().sort_values(["slot", "offset"])
    block_sizes = spans.groupby("slot").length.sum()
    assert (
        block_sizes.index.tolist() == list(range(len(block_sizes)))
        and (block_sizes != 64).sum() <= 3
    )
    assert (spans.offset == spans.groupby("slot").length.cumsum() - spans.length).all()


def test_whole_documents_appear_once_per_epoch(spark):
    docs = documents(
        spark,
        [
            (1, "a b", "x"),
            (1, "a b", "x"),
            (None, "c", "x"),
            (3, None, "x"),
            (4, "d", "y"),
        ],
    )
    mix = mix_sources(docs, {"x": 1}, scale=9, max_epochs=2)
    mixed_df = mix.whole_documents(docs)
    scheduled_df = mix.placed_documents(docs)
    assert_same_rows(
        scheduled_df.collect(),
        [(*row, epoch, 0) for row in docs.take(3) for epoch in (0, 1)],
    )
    assert mixed_df.dtypes == docs.dtypes
    assert Counter(row.doc_id for row in mixed_df.collect()) == {1: 4, None: 2}


@pytest.mark.parametrize("rows", [[], [(1, None, None)]])
def test_tables_without_words(spark, rows):
    ledger = mix_sources(documents(spark, rows), {None: 1}).ledger()
    assert ledger.collect() == [(1, 0, 0, 0.0, 0, None, [])] * len(rows)


def test_job_assigns_source_weights_in_code_point_order_and_follows_schedule(
    spark, small_tables
):
    ledger = jobs.source_mix(spark, small_tables).toPandas()
    sources = ledger.groupby("source").agg(
        words=("size", "sum"), target=("target", "first"), taken=("taken", "sum")
    )
    target_per_weight = sources.target / np.resize([5, 2, 1], len(sources))
    is_uncapped = sources.target < 2 * sources.words
    assert sources.target.sum() == pytest.approx(1.5 * sources.words.sum())
    assert (sources.target <= 2 * sources.words).all() and np.allclose(
        target_per_weight[is_uncapped], target_per_weight.max()
    )
    assert (sources.taken - sources.target).abs().max() <= 0.5

    # Rebuild the schedule as a bit-reversal permutation, skipping indices past the last block.
    block_sources = np.repeat(sources.index, -(-sources.taken // 1024))
    n_bits = len(block_sources).bit_length()
    permutation = [int(f"{index:0{n_bits}b}"[::-1], 2) for index in range(1 << n_bits)]
    assignments = ledger.explode("slots").dropna(subset="slots")
    assert set(zip(assignments.slots, assignments.source)) == set(
        enumerate(block_sources[i] for i in permutation if i < len(block_sources))
    )

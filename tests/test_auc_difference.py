"""Test pairwise model AUC comparisons against a brute-force reference over all row pairs."""

from itertools import combinations

import numpy as np
import pytest

from tabwright.operators import metrics, placements, score_sections
from tabwright.runtime import create_local_df, get_shared_dir
from tabwright.sources import files
from tests.helpers import assert_same_rows

SCHEMA = "site string, target int, scores array<double>"


def generate_rows(n_rows):
    """Yield rows scored by four models: one with distinct scores, one with many ties, one constant, one with nulls."""
    rng = np.random.default_rng(7)
    for i, target in enumerate(rng.integers(0, 2, n_rows).tolist()):
        continuous, coarse, nullable = (rng.normal(size=3) + target).tolist()
        scores = [
            continuous,
            round(coarse) / 1 if i % 11 else None,
            0.5,
            nullable if i % 3 else None,
        ]
        yield "north" if i % 4 else None, target, scores


def reference_auc_difference(rows, site, a, b):
    paired_rows = [
        (target, scores[a], scores[b])
        for row_site, target, scores in rows
        if row_site == site and None not in (scores[a], scores[b])
    ]
    target, *model_scores = np.array(paired_rows).T
    wins_a, wins_b = (
        (np.sign(score[target == 1, None] - score[target == 0]) + 1) / 2
        for score in model_scores
    )
    placement_diffs = [(wins_a - wins_b).mean(axis=axis) for axis in (0, 1)]
    std_error = np.sqrt(sum(diff.var(ddof=1) / len(diff) for diff in placement_diffs))
    return (
        site,
        a,
        b,
        *wins_a.shape,
        float(wins_a.mean()),
        float(wins_b.mean()),
        float(std_error),
    )


@pytest.mark.parametrize("rows_per_section", [40, 10_000])
def test_model_pairs_are_compared_on_rows_scored_by_both(
    spark, many_partitions, monkeypatch, rows_per_section
):
    monkeypatch.setattr(score_sections, "ROWS_PER_SECTION", rows_per_section)
    rows = list(generate_rows(600))
    expected = [
        reference_auc_difference(rows, site, *pair)
        for site in ("north", None)
        for pair in combinations(range(4), 2)
    ]
    assert_same_rows(
        metrics.auc_difference(
            create_local_df(spark, rows, SCHEMA), ["site"], 4
        ).collect(),
        expected,
    )


def test_scores_are_shuffled_in_few_blocks_and_intermediate_files_are_removed(
    spark, monkeypatch
):
    block_counts = []
    original_ranked = placements._ranked
    monkeypatch.setattr(
        placements,
        "_ranked",
        lambda df, *args: block_counts.append(df.count()) or original_ranked(df, *args),
    )
    size_before = files.size(spark, get_shared_dir(spark))
    assert (
        metrics.auc_difference(
            create_local_df(spark, generate_rows(50_000), SCHEMA), [], 4
        ).count()
        == 6
    )
    assert (
        block_counts[0] < 5_000
        and files.size(spark, get_shared_dir(spark)) - size_before < 1 << 20
    )


@pytest.mark.parametrize(
    "rows, n_models",
    [([], 0), ([], 2), ([(None, target, [0.5]) for target in (0, 0, 1, 1)], 1)],
)
def test_empty_input_or_single_model_returns_no_rows(spark, rows, n_models):
    assert (
        metrics.auc_difference(
            create_local_df(spark, rows, SCHEMA), [], n_models
        ).collect()
        == []
    )

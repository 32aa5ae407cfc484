"""Check that Spark's physical plans retain the optimizations needed for large tables."""

import re

import pytest

from tabwright.plans import encoding, profiling
from tabwright.plans.inputs import read_current_scores
from tabwright.plans.recipes import prepare
from tabwright.preparation import founder_recipes


@pytest.fixture
def plan_of(capsys):
    def explain(df):
        df.explain("formatted")
        return capsys.readouterr().out

    return explain


def n_shuffles(plan):
    return len(re.findall(r"^\(\d+\) Exchange", plan, re.MULTILINE))


def test_scans_prune_unused_columns(spark, small_tables, plan_of):
    assert "ReadSchema: struct<retention_status:string>" in plan_of(
        profiling.class_balance(spark, small_tables)
    )
    assert "founder_role" not in plan_of(encoding.derived_features(spark, small_tables))


def test_current_scores_use_predicate_pushdown_and_partial_aggregation(
    spark, small_tables, plan_of
):
    plan = plan_of(read_current_scores(spark, small_tables).filter("model = 'mlp'"))
    assert "GreaterThanOrEqual(score,0.0)" in plan and "EqualTo(model,mlp)" in plan
    assert "partial_" in plan and "Window" not in plan and n_shuffles(plan) == 1


def test_top_categories_applies_window_group_limit_before_shuffle(
    spark, small_tables, plan_of
):
    assert re.search(
        r"row_number\(\), 5, Partial",
        plan_of(profiling.top_categories(spark, small_tables)),
    )


def test_fitted_recipe_requires_no_shuffle(spark, small_tables, plan_of):
    assert (
        n_shuffles(
            plan_of(prepare(spark, small_tables, founder_recipes.PRUNED).unseen())
        )
        == 0
    )

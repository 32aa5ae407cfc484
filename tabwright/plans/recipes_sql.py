"""DuckDB reference queries for the preprocessing recipes."""

from collections.abc import Callable

from tabwright.plans import encoding_sql as step
from tabwright.plans.cleaning_sql import CLEAN_FOUNDERS, impute_median, impute_mode
from tabwright.plans.inputs_sql import (
    FOUNDERS,
    NOMINAL_COLUMNS,
    NUMERIC_COLUMNS,
    RATING_COLUMNS,
    TARGET,
    finite,
    names,
)

_FOUR_RATINGS = names(RATING_COLUMNS)[:4]
_SIX_ONE_HOT_COLUMNS = """founder_gender, education_background, personal_status, founder_role, team_size_category,
    leadership_scope"""
_START_AGE = f"{step.CLIPPED_AGE} - years_with_startup"


def _to_double_array(exprs: list[str]) -> str:
    return "[" + ", ".join(f"({expr})::double" for expr in exprs) + "]"


def _numbers(**overrides: str) -> list[str]:
    return [overrides.get(name, name) for name in names(NUMERIC_COLUMNS)]


def _encode_ordinals(
    encode_rating: Callable[[str], str],
    rating_columns: list[str],
    encode_flag: Callable[[str], str] = step.flag,
) -> list[str]:
    return [
        *map(encode_rating, rating_columns),
        encode_flag("working_overtime"),
        step.STAGE,
        encode_flag("remote_operations"),
    ]


def _scaled(
    source_sql: str,
    feature_exprs: list[str],
    one_hot_columns: str,
    part: str = "is_train",
    fitted: str = "is_train = 1",
) -> str:
    """Build SQL for a standardised feature vector of ``feature_exprs`` followed by the one-hot encoded columns.

    Scaling statistics are computed on the rows that match the ``fitted`` predicate.
    """
    one_hot_sql = " || ".join(
        f"""coalesce((select list((level is not distinct from {name})::double order by level)
                      from {step.levels_drop_first(name, "filled")}), [])"""
        for name in names(one_hot_columns)
    )
    return f"""
    with filled as materialized (select *, row_number() over () as row_no from ({source_sql})),
    cells as (
        select row_no, founder_id, {part}, target, unnest(raw) as x, generate_subscripts(raw, 1) as position
        from (select *, {_to_double_array(feature_exprs)} || {one_hot_sql} as raw from filled)),
    scales as (
        select position, avg(x) as mean, coalesce(nullif(stddev_pop(x), 0), 1) as deviation
        from cells where {fitted} group by position)
    select founder_id, {part}, target, list((x - mean) / deviation order by position) as features
    from cells left join scales using (position) group by row_no, founder_id, {part}, target"""


def _build_imputation_sql(replacements: str) -> str:
    return f"select * replace ({replacements}), {TARGET} as target from {FOUNDERS}"


_ALL_ATTRIBUTES = [
    *_numbers(founder_age=step.CLIPPED_AGE),
    *_encode_ordinals(step.rating_0_5, names(RATING_COLUMNS)),
    step.flag("leadership_scope"),
    step.flag("innovation_support"),
    _START_AGE,
]

_SCALED_SPLIT = _scaled(
    f"select * from ({CLEAN_FOUNDERS}) join holdout_flags using (founder_id) where target is not null",
    _ALL_ATTRIBUTES,
    step.DUMMY_COLUMNS,
    part="is_holdout",
    fitted="not is_holdout",
)

CLEAN_HOLDOUT_FEATURES = (
    f"select founder_id, target, is_holdout, features from ({_SCALED_SPLIT})"
)
"""The split is random, so this query reads it from the table ``holdout_flags(founder_id, is_holdout)``."""

KEEP_ALL_ROWS_FEATURES = _scaled(
    _build_imputation_sql(
        f"""{impute_median("monthly_revenue_generated")}, {impute_median("years_since_founding")},
            {impute_median("num_dependents")}, {impute_mode("team_size_category", FOUNDERS)}"""
    ),
    _ALL_ATTRIBUTES,
    step.DUMMY_COLUMNS,
)

PRUNED_FEATURES = _scaled(
    _build_imputation_sql(step.IMPUTED_NUMERIC_COLUMNS),
    [
        *_numbers(
            founder_age=step.CLIPPED_AGE, monthly_revenue_generated=step.LOG_REVENUE
        ),
        *_encode_ordinals(step.rating_0_5, _FOUR_RATINGS),
        _START_AGE,
    ],
    "founder_gender, education_background, personal_status",
)

INTERACTIONS_FEATURES = _scaled(
    _build_imputation_sql(step.IMPUTED_NUMERIC_COLUMNS),
    [
        *_numbers(),
        *_encode_ordinals(step.rating_0_4, _FOUR_RATINGS),
        step.REVENUE_EFFICIENCY,
        "founder_age - years_with_startup",
        step.SATISFACTION_SCORE,
        step.BURNOUT_INDEX,
    ],
    _SIX_ONE_HOT_COLUMNS,
)

LOG_REVENUE_FEATURES = _scaled(
    _build_imputation_sql(step.IMPUTED_NUMERIC_COLUMNS),
    [
        *_numbers(monthly_revenue_generated=step.LOG_REVENUE),
        *_encode_ordinals(
            step.rating_0_4,
            _FOUR_RATINGS,
            lambda name: f"coalesce({step.flag(name)}, 0)",
        ),
    ],
    _SIX_ONE_HOT_COLUMNS,
)

_RAW_NUMERIC_FEATURES = [
    *map(finite, names(NUMERIC_COLUMNS)),
    step.AGE_AT_FOUNDING,
    step.TENURE_RATIO,
    step.UNHAPPY_OVERTIME,
]

TRAIN_FITTED_FEATURES = f"""
with founders as materialized (select *, row_number() over () as row_no from {FOUNDERS}),
cells as (
    select row_no, is_train, unnest({_to_double_array(_RAW_NUMERIC_FEATURES)}) as x, unnest(range(10)) as position from founders),
filled as (
    select row_no, is_train, position, coalesce(x, middle) as x
    from cells join (select position, median(x) as middle from cells where is_train = 1 group by all) using (position)
    where middle is not null),
scales as (
    select position, avg(x) as mean, coalesce(nullif(stddev_pop(x), 0), 1) as deviation
    from filled where is_train = 1 group by position),
numbers as (
    select row_no, list((x - mean) / deviation order by position) as scaled
    from filled join scales using (position) group by row_no)
select founder_id, is_train, {TARGET} as target,
       scaled || {_to_double_array(step.ORDINALS)} || ({step.indicators(NOMINAL_COLUMNS)})::double[] as features
from founders join numbers using (row_no)"""

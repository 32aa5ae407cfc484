"""DuckDB reference queries for the individual preprocessing steps."""

from tabwright.plans.cleaning_sql import impute_median, impute_mode
from tabwright.plans.inputs_sql import (
    CATEGORICAL_COLUMNS,
    FOUNDERS,
    NOMINAL_COLUMNS,
    NUMERIC_COLUMNS,
    RATING_COLUMNS,
    TARGET,
    cells,
    finite,
    names,
)

FLAG_COLUMNS = (
    "working_overtime, remote_operations, leadership_scope, innovation_support"
)
DUMMY_COLUMNS = "founder_gender, founder_role, education_background, personal_status, team_size_category"


def _encode_rating(expr: str) -> str:
    return f"""(case when {expr} in ('Low', 'Poor') then 0 when {expr} = 'Below Average' then 1
        when {expr} in ('Fair', 'Medium', 'Average') then 2 when {expr} in ('Good', 'High') then 3
        when {expr} in ('Very High', 'Excellent') then 4 end)"""


def rating_0_5(name: str) -> str:
    """Build SQL that encodes a rating on the 0-5 scale."""
    return f"coalesce({_encode_rating(name)} + 1, 0)"


def rating_0_4(name: str) -> str:
    """Build SQL that encodes a rating on the 0-4 scale."""
    return f"coalesce({_encode_rating(name)}, 2)"


def flag(name: str) -> str:
    """Build SQL that encodes a Yes/No column as 1/0."""
    return f"(case {name} when 'No' then 0 when 'Yes' then 1 end)"


STAGE = """(case startup_stage when 'Mid' then 2 when 'Senior' then 3 when 'Growth' then 3
    when 'Established' then 4 else 1 end)"""

ORDINALS = [
    f"coalesce(list_position({categories}, coalesce({name}, 'Missing')) - 1, -1)"
    for name, categories in zip(
        names(RATING_COLUMNS),
        (
            ["Poor", "Fair", "Good", "Excellent", "Missing"],
            ["Low", "Medium", "High", "Very High", "Missing"],
            ["Below Average", "Low", "Average", "High", "Excellent"],
            ["Low", "Moderate", "High", "Excellent"],
            ["Low", "Medium", "High", "Very High"],
        ),
    )
]

CLIPPED_AGE = "(case when founder_age < 18 then 18 else founder_age end)"
AGE_AT_FOUNDING = f"(founder_age - {finite('years_since_founding')})"
TENURE_RATIO = (
    f"(years_with_startup / nullif({finite('years_since_founding')} + 1e-6, 0))"
)
UNHAPPY_OVERTIME = f"""(coalesce({flag("working_overtime")}, 0)::double * case venture_satisfaction
    when 'Low' then 1 when 'Medium' then 0.5 when 'High' then 0 when 'Very High' then 0 end)"""
LOG_REVENUE = "(case when monthly_revenue_generated > -1 then ln(1 + monthly_revenue_generated) end)"
REVENUE_EFFICIENCY = f"({LOG_REVENUE} / nullif(years_since_founding + 1, 0))"
SATISFACTION_SCORE = f"""(case when coalesce(venture_satisfaction, 'Unknown') = 'Unknown' then 2
    else {_encode_rating("venture_satisfaction")} end)"""
BURNOUT_INDEX = f"({flag('working_overtime')} / ({SATISFACTION_SCORE} + 1))"

IMPUTED_NUMERIC_COLUMNS = f"""{impute_median("monthly_revenue_generated")}, {impute_median("years_since_founding")},
    {impute_mode("num_dependents", FOUNDERS, numeric=True)}"""

DERIVED_FEATURES = f"""
select founder_id, is_train, {AGE_AT_FOUNDING} as age_at_founding, {TENURE_RATIO} as tenure_ratio,
       {UNHAPPY_OVERTIME} as unhappy_overtime, {CLIPPED_AGE} as clipped_age,
       clipped_age - years_with_startup as start_age
from {FOUNDERS}"""

INTERACTION_FEATURES = f"""
select founder_id, is_train, {LOG_REVENUE} as log_revenue, {REVENUE_EFFICIENCY} as revenue_efficiency,
       founder_age - years_with_startup as prior_experience, {SATISFACTION_SCORE} as satisfaction_score,
       {BURNOUT_INDEX} as burnout_index
from (select * replace ({IMPUTED_NUMERIC_COLUMNS}) from {FOUNDERS})"""

IMPUTE_MISSING = f"""
select founder_id, is_train, {IMPUTED_NUMERIC_COLUMNS}, {impute_mode("team_size_category", FOUNDERS)},
       coalesce(work_life_balance_rating, 'Unknown') as work_life_balance_rating,
       coalesce(venture_satisfaction, 'Unknown') as venture_satisfaction, n_missing
from (select *, (6 - list_count([team_size_category, work_life_balance_rating, venture_satisfaction])
                   - list_count([{finite("monthly_revenue_generated")}, {finite("years_since_founding")},
                                 {finite("num_dependents")}]))::int as n_missing
      from {FOUNDERS})"""

_PREFIXES = dict(
    zip(
        names(RATING_COLUMNS),
        names("work_life, satisfaction, performance, reputation, visibility"),
    )
)

ENCODE_RATINGS = f"""
select founder_id, {", ".join(f"{rating_0_5(name)} as {prefix}_0_5" for name, prefix in _PREFIXES.items())},
       {", ".join(f"{rating_0_4(name)} as {prefix}_0_4" for name, prefix in _PREFIXES.items())}
from founders_train"""

ENCODE_FLAGS_STAGE = f"""
select founder_id, {", ".join(f"{flag(name)} as {name}" for name in names(FLAG_COLUMNS))}, {STAGE} as startup_stage,
       {TARGET} as target
from founders_train"""

ENCODE_ORDINAL = f"""
select founder_id, {", ".join(f"{expr} as {name}" for expr, name in zip(ORDINALS, names(RATING_COLUMNS)))}
from founders_train"""


def indicators(columns: str) -> str:
    """Build SQL for a row's one-hot vector over the columns' training categories, with nulls ordered last."""
    return " || ".join(
        f"""(select list((level is not distinct from {name})::int order by level nulls last)
             from (select distinct train.{name} as level from founders_train as train))"""
        for name in names(columns)
    )


def levels_drop_first(name: str, table: str) -> str:
    """Build a subquery of a column's distinct non-null values in ``table`` as ``level``, dropping the first."""
    return f"(select distinct t.{name} as level from {table} as t where level is not null order by level offset 1)"


ONE_HOT = f"""
select *, (10 - list_sum(indicators))::int as n_unseen
from (select founder_id, {indicators(NOMINAL_COLUMNS)} as indicators from founders_test)"""

SPARSE_ONE_HOT = f"""
select founder_id, [(no - 1)::int for no in range(1, len(indicators) + 1) if indicators[no] = 1] as positions,
       len(indicators)::int as n_levels, n_unseen
from ({ONE_HOT})"""

_ACTIVE_DUMMIES = ", ".join(
    f"case when {name} in {levels_drop_first(name, FOUNDERS)} then '{name}_' || {name} end"
    for name in names(DUMMY_COLUMNS)
)
_N_DUMMIES = " + ".join(
    f"(select count(*) from {levels_drop_first(name, FOUNDERS)})"
    for name in names(DUMMY_COLUMNS)
)

DUMMIES_DROP_FIRST = f"""
select founder_id, is_train, list_filter(dummies, lambda name: name is not null) as active_dummies,
       ({_N_DUMMIES})::int as n_dummies
from (select *, [{_ACTIVE_DUMMIES}] as dummies from {FOUNDERS})"""

_SCALED = ", ".join(
    f"""({finite(name)} - (select avg({finite(name)}) from founders_train))
        / (select coalesce(nullif(stddev_pop({finite(name)}), 0), 1) from founders_train) as {name}"""
    for name in names(NUMERIC_COLUMNS)
)

STANDARD_SCALE = f"select founder_id, {_SCALED} from founders_test"

UNMAPPED_CATEGORIES = f"""
select column_name, value as category, count(*) filter (is_train = 1) as n_train,
       count(*) filter (is_train = 0) as n_test,
       case when column_name in {names(RATING_COLUMNS)} and value != 'Unknown' and {_encode_rating("value")} is null
              or column_name in {names(FLAG_COLUMNS)} and {flag("value")} is null
              or column_name = 'startup_stage' and value not in ('Entry', 'Mid', 'Senior', 'Growth', 'Established')
            then 'no_code' when n_train = 0 then 'test_only' end as problem
from {cells(CATEGORICAL_COLUMNS, FOUNDERS)} group by column_name, value having problem is not null"""

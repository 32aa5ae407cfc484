"""DuckDB reference queries for the cleaning jobs."""

from tabwright.plans.inputs_sql import FOUNDERS, TARGET, finite


def impute_median(name: str) -> str:
    """Build SQL that imputes a column's missing values with its median over the rows in scope."""
    return f"coalesce({finite(name)}, median({finite(name)}) over ()) as {name}"


def impute_mode(name: str, table: str, numeric: bool = False) -> str:
    """Build SQL that imputes a column's missing values with its mode in ``table``."""
    value_expr = finite(name) if numeric else name
    mode_query = f"select {value_expr} as v from {table} where v is not null group by v order by count(*) desc, v limit 1"
    return f"coalesce({value_expr}, ({mode_query})) as {name}"


CLEAN_FOUNDERS = f"""
with valid as (select distinct * from founders_train where founder_age >= 18 and founder_age - years_with_startup >= 16)
select * exclude (retention_status) replace (
           {impute_median("monthly_revenue_generated")}, {impute_median("years_since_founding")},
           {impute_median("num_dependents")}, {impute_mode("team_size_category", "valid")},
           coalesce(work_life_balance_rating, 'Unknown') as work_life_balance_rating,
           coalesce(venture_satisfaction, 'Unknown') as venture_satisfaction),
       founder_age - years_with_startup as start_age, {TARGET} as target
from valid"""

VALIDITY_AUDIT = """
select founder_id, founder_age, years_with_startup,
       case when founder_age is null then 'age_missing' when founder_age < 18 then 'under_18'
            when years_with_startup is null then 'tenure_missing'
            when founder_age - years_with_startup < 16 then 'started_before_16' end as reason,
       count(*) as n_rows
from founders_train where reason is not null group by all"""

COMPLETE_CASES = """
select * from (
    select founder_id, monthly_revenue_generated, num_dependents, years_since_founding, work_life_balance_rating,
           venture_satisfaction, team_size_category, retention_status
    from founders_train
    where not (isnan(monthly_revenue_generated) or isnan(num_dependents) or isnan(years_since_founding)))
where columns(*) is not null"""

_WITHOUT_NAN = ", ".join(
    f"case when not isnan({name}) then {name} end as {name}"
    for name in ("monthly_revenue_generated", "num_dependents", "years_since_founding")
)

DUPLICATE_PROFILES = f"""
select first_founder_id, n_rows, n_founders from (
    select * exclude (founder_id), min(founder_id) as first_founder_id, count(*) as n_rows,
           count(distinct founder_id) as n_founders
    from (select * replace ({_WITHOUT_NAN}) from founders_train)
    group by all)
where n_rows > 1"""

TAGGED_UNION = f"""
select founder_id, is_train, * exclude (founder_id, is_train, founder_visibility, innovation_support)
from {FOUNDERS}"""

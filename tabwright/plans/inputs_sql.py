"""DuckDB SQL fragments shared by the jobs' reference queries.

Each ``<name>_sql`` module defines the expected output of the jobs in ``<name>`` in plain SQL, ignoring scalability.
The tests compare the two. The SQL hard-codes its own names and encodings to check the library's independently.
"""

NUMERIC_COLUMNS = """founder_age, years_with_startup, monthly_revenue_generated, funding_rounds_led,
    distance_from_investor_hub, num_dependents, years_since_founding"""
RATING_COLUMNS = """work_life_balance_rating, venture_satisfaction, startup_performance_rating, startup_reputation,
    founder_visibility"""
NOMINAL_COLUMNS = """founder_gender, founder_role, working_overtime, education_background, personal_status,
    startup_stage, team_size_category, remote_operations, leadership_scope, innovation_support"""
CATEGORICAL_COLUMNS = f"{RATING_COLUMNS}, {NOMINAL_COLUMNS}"

IS_LABELLED = "retention_status in ('Left', 'Stayed')"
TARGET = "case retention_status when 'Left' then 1 when 'Stayed' then 0 end"

FOUNDERS = """(
    select *, 1 as is_train from founders_train
    union all by name
    select *, 'Unknown' as retention_status, 0 as is_train from founders_test)"""

LABELS = f"(select distinct founder_id, {TARGET} as target from founders_train where {IS_LABELLED})"

CURRENT_SCORES = """(
    select founder_id, model, score_id, score from model_scores where score between 0 and 1
    qualify row_number() over (partition by founder_id, model order by scored_at desc, score_id desc) = 1)"""

LABELLED_SCORES = f"(select model, target, score from {CURRENT_SCORES} join {LABELS} using (founder_id))"


def names(columns: str) -> list[str]:
    """Split a comma-separated string into column names."""
    return [name.strip() for name in columns.split(",")]


def finite(name: str) -> str:
    """Build SQL that casts a column to double and replaces non-finite values with null."""
    return f"(case when isfinite({name}::double) then {name}::double end)"


def status(condition: str) -> str:
    """Build SQL that maps a boolean prediction to its ``retention_status`` label."""
    return f"case when {condition} then 'Left' when not ({condition}) then 'Stayed' end as retention_status"


def cells(columns: str, table: str = "founders_train", numeric: bool = False) -> str:
    """Build SQL that unpivots ``columns``, adding ``column_no``, ``column_name`` and ``value`` and skipping nulls."""
    union_query = " union all ".join(
        f"select *, {column_no} as column_no, '{name}' as column_name, {finite(name) if numeric else name} as value "
        f"from {table}"
        for column_no, name in enumerate(names(columns))
    )
    return f"(select * from ({union_query}) where value is not null)"


NUMBERS = cells(NUMERIC_COLUMNS, numeric=True)

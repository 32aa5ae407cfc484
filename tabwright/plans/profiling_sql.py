"""DuckDB reference queries for the profiling jobs."""

from tabwright.plans.inputs_sql import (
    CATEGORICAL_COLUMNS,
    IS_LABELLED,
    NUMERIC_COLUMNS,
    TARGET,
    cells,
    finite,
    names,
)

_ALL_COLUMNS = names(
    f"founder_id, {NUMERIC_COLUMNS}, {CATEGORICAL_COLUMNS}, retention_status"
)


def _nan_to_null(name: str) -> str:
    return f"(case when typeof({name}) != 'DOUBLE' or {name}::varchar not like '%nan' then {name} end)"


def _union_per_column(columns: list[str], build_select) -> str:
    return (
        "("
        + " union all ".join(
            f"select '{name}' as column_name, {build_select(name)}" for name in columns
        )
        + ")"
    )


_COLUMN_COUNTS = _union_per_column(
    _ALL_COLUMNS,
    lambda name: f"""{_ALL_COLUMNS.index(name) + 1} as column_no, typeof(any_value({name})) as stored_type,
        count(*) as n_rows, count({_nan_to_null(name)}) as n_present, count(distinct {_nan_to_null(name)}) as n_distinct
        from founders_train""",
)

DATA_HEALTH_REPORT = f"""
select column_name, replace(lower(stored_type), 'varchar', 'string') as column_type, n_rows, n_present,
       n_rows - n_present as n_missing, 100 * n_missing / nullif(n_rows, 0) as missing_pct, n_distinct,
       case when n_missing > 0 then row_number() over (order by n_present, column_name)::int end as missing_rank,
       n_rows - (select count(*) from (select distinct {", ".join(map(_nan_to_null, _ALL_COLUMNS))} from founders_train))
           as n_duplicate_rows
from {_COLUMN_COUNTS}"""

COLUMN_ROLES = f"""
select column_name, column_no,
       case when column_name = 'founder_id' then 'id' when column_name = 'retention_status' then 'target'
            when stored_type = 'VARCHAR' then 'categorical' else 'numeric' end as column_role,
       case when column_role = 'categorical' then n_distinct end as n_levels, n_levels < 20 as is_low_cardinality
from {_COLUMN_COUNTS}"""

CLASS_BALANCE = """
select retention_status, count(*) as n, 100 * count(*) / sum(count(*)) over () as pct
from founders_train where retention_status is not null group by retention_status"""

NUMERIC_SUMMARY = "select * from " + _union_per_column(
    names(f"founder_id, {NUMERIC_COLUMNS}"),
    lambda name: f"""count(x) as n, avg(x) as mean, stddev_samp(x) as std, min(x) as min_value,
        quantile_cont(x, 0.25) as q1, median(x) as median, quantile_cont(x, 0.75) as q3, max(x) as max_value
        from (select {finite(name)} as x from founders_train)""",
)

TOP_CATEGORIES = f"""
select column_name, row_number() over (partition by column_name order by count(*) desc, value)::int as place,
       value as category, count(*) as n
from {cells(CATEGORICAL_COLUMNS)} group by column_name, value qualify place <= 5"""

_MOMENTS = _union_per_column(
    names(NUMERIC_COLUMNS),
    lambda name: f"""count(*) - count(x) as n_missing,
        case when count(x) < 3 then null when min(x) = max(x) then 0 else skewness(x) end as skewness,
        case when count(x) < 4 then null when min(x) = max(x) then 0 else kurtosis(x) end as kurtosis
        from (select {finite(name)} as x from founders_train)""",
)

SKEW_REPORT = f"""
select *,
       case when abs(skewness) > 1 then 'transform' when abs(skewness) > 0.5 then 'moderate'
            else 'near_normal' end as advice,
       row_number() over (order by abs(skewness) desc nulls last, column_name)::int as place
from {_MOMENTS}"""

_MISSINGNESS_RATES = _union_per_column(
    _ALL_COLUMNS[1:-1],
    lambda name: f"""count(*) filter (gap) as n_missing, count(*) filter (not gap) as n_present,
        avg(target) filter (gap) as left_rate_missing, avg(target) filter (not gap) as left_rate_present
        from (select {_nan_to_null(name)} is null as gap, {TARGET} as target from founders_train where {IS_LABELLED})""",
)

MISSINGNESS_SIGNAL = f"select * from {_MISSINGNESS_RATES} where n_missing > 0"


def _build_association_sql(column_pairs: list[tuple[str, str]], condition: str) -> str:
    pair_structs = ", ".join(
        f"{{column_a: '{a}', column_b: '{b}', a: {a}, b: {b}}}" for a, b in column_pairs
    )
    return f"""(
    with observed as materialized (
        select *, count(*)::double as o
        from (select unnest([{pair_structs}], recursive := true) from founders_train where {condition})
        where a is not null and b is not null group by column_a, column_b, a, b),
    grid as (
        select column_a, column_b, a, b, coalesce(o, 0) as o,
               row_total * column_total / sum(o) over (partition by column_a, column_b) as e
        from (select column_a, column_b, a, sum(o) as row_total from observed group by all)
        join (select column_a, column_b, b, sum(o) as column_total from observed group by all)
            using (column_a, column_b)
        left join observed using (column_a, column_b, a, b)),
    tests as (
        select column_a, column_b, sum(o)::bigint as n, count(distinct a) as r, count(distinct b) as k,
               case when r = 2 and k = 2 then sum(pow(greatest(abs(o - e) - 0.5, 0), 2) / e)
                    else sum(pow(o - e, 2) / e) end as chi_square,
               least(r - pow(r - 1, 2) / (n - 1), k - pow(k - 1, 2) / (n - 1)) - 1 as d
        from grid group by column_a, column_b)
    select column_a, column_b, n, chi_square,
           case when n = 1 or d = 0 then 0
                else sqrt(greatest(0, chi_square / n - (r - 1) * (k - 1) / (n - 1)) / d) end as cramers_v
    from tests)"""


_CATEGORICAL_COLUMNS = names(CATEGORICAL_COLUMNS)

ASSOCIATION_RANKING = f"""
select column_a as column_name, n, chi_square, cramers_v, cramers_v < 0.05 as is_noise,
       row_number() over (order by cramers_v desc, column_a)::int as place
from {_build_association_sql([(name, "retention_status") for name in _CATEGORICAL_COLUMNS], IS_LABELLED)}"""

FEATURE_ASSOCIATION_MATRIX = "select * from " + _build_association_sql(
    [
        (column_a, column_b)
        for index, column_a in enumerate(_CATEGORICAL_COLUMNS)
        for column_b in _CATEGORICAL_COLUMNS[:index]
    ],
    "true",
)

ANY_TABLE_PROFILE = " union all ".join(f"""(
    select '{table}' as table_name, column_name, count(*) as n_rows, count(*) - count(text) as n_missing,
           count(distinct text) as n_distinct, avg(x) as mean, stddev_samp(x) as std, median(x) as median
    from (
        select column_name, cell[1] in ('INTEGER', 'BIGINT', 'FLOAT', 'DOUBLE') as is_number,
               case when not is_number then cell[2] when cell[2] = '-0.0' then '0.0'
                    when cell[2] not like '%nan' then cell[2] end as text,
               case when is_number then {finite("text")} end as x
        from (unpivot (select [typeof(columns(*)), columns(*)::varchar] from {table})
              on columns(*) into name column_name value cell))
    group by column_name)""" for table in ("orders", "lineitem", "events", "documents"))


def _build_comparison_sql(name: str, is_numeric: bool) -> str:
    expr = finite(name) if is_numeric else name
    window_spec = "order by value" if is_numeric else "partition by value"
    return f"""(
    with shares as (
        select distinct value, sum(in_train) over ({window_spec}) / nullif(sum(in_train) over (), 0)
               - sum(1 - in_train) over ({window_spec}) / nullif(sum(1 - in_train) over (), 0) as gap
        from (select {expr} as value, 1 as in_train from founders_train union all select {expr}, 0 from founders_test)
        where value is not null)
    select '{name}' as column_name,
           (select count({expr}) from founders_train) as n_train, (select count({expr}) from founders_test) as n_test,
           (select 100 * avg(({expr} is null)::int) from founders_train) as train_missing_pct,
           (select 100 * avg(({expr} is null)::int) from founders_test) as test_missing_pct,
           (select {"max(abs(gap))" if is_numeric else "sum(abs(gap)) / 2"} from shares) as distance)"""


TRAIN_TEST_COMPARISON = " union all ".join(
    _build_comparison_sql(name, name in names(NUMERIC_COLUMNS))
    for name in names(f"{NUMERIC_COLUMNS}, {CATEGORICAL_COLUMNS}")
)

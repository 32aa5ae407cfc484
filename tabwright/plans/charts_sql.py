"""DuckDB reference queries for the chart jobs that produce exact results."""

from tabwright.plans.inputs_sql import (
    CATEGORICAL_COLUMNS,
    IS_LABELLED,
    NUMBERS,
    NUMERIC_COLUMNS,
    cells,
    finite,
    names,
)

CORRELATION_MATRIX = " union all ".join(
    f"""select '{a}' as column_a, '{b}' as column_b, count(x + y) as n, nullif(corr(x, y), 'nan') as r
        from (select {finite(a)} as x, {finite(b)} as y from founders_train)"""
    for index, a in enumerate(names(NUMERIC_COLUMNS))
    for b in names(NUMERIC_COLUMNS)[:index]
)

RETENTION_CROSSTAB = f"""
with categories as (
    select column_name, value as category, count(*) filter (retention_status = 'Left') as n_left,
           count(*) filter (retention_status = 'Stayed') as n_stayed,
           count(*) over (partition by column_name) as n_levels
    from {cells(CATEGORICAL_COLUMNS)} group by column_name, value)
select column_name, category, retention_status, n, case when n_levels < 20 then n / (n_left + n_stayed) end as share
from (select *, unnest(['Left', 'Stayed']) as retention_status, unnest([n_left, n_stayed]) as n from categories)
where n_left + n_stayed > 0"""

HISTOGRAM = f"""
with layout as (
    select column_name, min(value) as lo, max(value) as hi,
           quantile_cont(value, 0.75) - quantile_cont(value, 0.25) as iqr,
           case when lo = hi then 1 else ceil(greatest(
               log2(count(*)) + 1, (hi - lo) * pow(count(*), 1 / 3) / nullif(2 * iqr, 0)))::bigint end as n_bins
    from {NUMBERS} group by column_name)
select column_name, bin_no, n_bins, lo + bin_no * (hi - lo) / n_bins as bin_start, count(*) as n_values
from (select *, case when value = hi then n_bins - 1 else floor((value - lo) * n_bins / (hi - lo))::bigint end as bin_no
      from {NUMBERS} join layout using (column_name))
group by all"""

BOX_STATS = f"""
with boxes as (
    select column_name, retention_status, count(*) as n, quantile_cont(value, 0.25) as q1, median(value) as median,
           quantile_cont(value, 0.75) as q3, q1 - 1.5 * (q3 - q1) as low, q3 + 1.5 * (q3 - q1) as high
    from {NUMBERS} where {IS_LABELLED} group by column_name, retention_status)
select column_name, retention_status, n, q1, median, q3,
       min(value) filter (value between low and high) as whisker_low,
       max(value) filter (value between low and high) as whisker_high,
       count(*) filter (value < low) as n_below, count(*) filter (value > high) as n_above
from {NUMBERS} join boxes using (column_name, retention_status) group by all"""


def _grid_counts_sql(x: str, y: str, n_bins: int) -> str:
    def build_bin_sql(name: str) -> str:
        value = finite(name)
        lo = f"min({value}) over ()"
        hi = f"max({value}) over ()"
        return f"""case when {value} = {lo} then 0 when {value} = {hi} then {n_bins - 1}
                        else floor(({value} - {lo}) * {n_bins} / ({hi} - {lo}))::int end"""

    return f"""
        select '{x}' as column_x, '{y}' as column_y, retention_status, bin_x, bin_y, count(*) as n
        from (select retention_status, {build_bin_sql(x)} as bin_x, {build_bin_sql(y)} as bin_y from founders_train)
        where {IS_LABELLED} and bin_x + bin_y is not null group by all"""


PAIR_GRID = " union all ".join(
    [
        _grid_counts_sql("founder_age", "years_with_startup", 50),
        _grid_counts_sql("founder_age", "monthly_revenue_generated", 50),
        _grid_counts_sql("years_with_startup", "monthly_revenue_generated", 50),
    ]
)

SCATTER_GRID = f"""
select retention_status, bin_x as age_bin, bin_y as revenue_bin, n
from ({_grid_counts_sql("founder_age", "monthly_revenue_generated", 400)})"""

"""DuckDB reference query for the naive Bayes job's expected output."""

from tabwright.plans.inputs_sql import status
from tabwright.plans.recipes_sql import INTERACTIONS_FEATURES

NAIVE_BAYES_LOG_ODDS = f"""
with cells as materialized (
    select founder_id, is_train, target, coalesce(x, 0) as x, position
    from (select *, unnest(features) as x, generate_subscripts(features, 1) as position
          from ({INTERACTIONS_FEATURES}))),
model as (
    select position, 1e-9 * max(var_pop(x)) over () as smoothing, ln(avg(target) / (1 - avg(target))) as prior,
           avg(x) filter (target = 1) as mean_1, var_pop(x) filter (target = 1) + smoothing as variance_1,
           avg(x) filter (target = 0) as mean_0, var_pop(x) filter (target = 0) + smoothing as variance_0
    from cells where target is not null group by position having count(distinct target) = 2)
select founder_id,
       any_value(prior) + sum(pow(x - mean_0, 2) / variance_0 - pow(x - mean_1, 2) / variance_1
                              + ln(variance_0 / variance_1)) / 2 as log_odds,
       {status("log_odds > 0")}
from cells join model using (position) where is_train = 0 and smoothing > 0 group by founder_id"""

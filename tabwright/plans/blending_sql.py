"""DuckDB reference queries for the blending jobs' expected output."""

from tabwright.plans.evaluation_sql import TOP_MODELS, best_threshold
from tabwright.plans.inputs_sql import CURRENT_SCORES, LABELS, names, status

_MODELS = names("logistic, mlp, nbayes, boost_leaf, boost_sampled, boost_depth")

ALIGNED_SCORES = f"""
select founder_id, target, {", ".join(f"max(score) filter (model = '{name}') as {name}" for name in _MODELS)},
       count(*)::int as n_models
from {CURRENT_SCORES} left join {LABELS} using (founder_id) where model in {_MODELS} group by founder_id, target"""

SCORE_CORRELATION = f"with aligned as materialized ({ALIGNED_SCORES}) " + " union all ".join(
    f"select '{a}' as model_a, '{b}' as model_b, count({a} + {b}) as n, nullif(corr({a}, {b}), 'nan') as r from aligned"
    for index, a in enumerate(_MODELS)
    for b in _MODELS[:index]
)

MEAN_BLEND = f"""
with means as materialized (
    select founder_id, 'mean' as model, round((boost_leaf + boost_sampled + boost_depth) / 3, 12) as score, target
    from ({ALIGNED_SCORES}) where score is not null)
select founder_id, score, threshold, f1 as validation_f1, {status("score >= threshold")}
from means semi join founders_test using (founder_id)
join {best_threshold("(select * from means where target is not null)", "f1")} using (model)"""

WEIGHTED_BLEND = f"""
select *, {status("score >= 0.5")} from (
    select founder_id, count(*)::int as n_models, round(sum(blend_weight * score) / sum(blend_weight), 12) as score
    from {CURRENT_SCORES} join model_configs using (model) semi join founders_test using (founder_id)
    where isfinite(blend_weight) and blend_weight > 0 group by founder_id)"""

_TOP_SCORES = f"""
top_scores as materialized (
    select founder_id, target, list(score order by place) as s
    from {CURRENT_SCORES} join ({TOP_MODELS}) using (model) left join {LABELS} using (founder_id)
    group by founder_id, target having count(*) = 3)"""

_WEIGHT_TRIALS = """(
    with candidates as (
        select 0 as preference, 1 / 3 as weight_1, 1 / 3 as weight_2, 1 / 3 as weight_3
        union all
        select 1, i / 20, j / 20, (20 - i - j) / 20 from (select i, unnest(range(21 - i)) as j from range(21) t(i))),
    outcomes as (
        select preference, weight_1, weight_2, weight_3, target,
               round(weight_1 * s[1] + weight_2 * s[2] + weight_3 * s[3], 12) >= 0.5 as leaves
        from top_scores join (select *, unnest([0, 1]) as target from candidates) using (target)),
    counts as (
        select preference, weight_1, weight_2, weight_3, sum(target) as p, sum(1 - target) as n,
               count(*) filter (target = 1 and leaves) * n + count(*) filter (target = 0 and not leaves) * p as hits
        from outcomes group by preference, weight_1, weight_2, weight_3)
    select row_number() over (order by hits desc, preference, weight_1 desc, weight_2 desc)::int as place,
           weight_1, weight_2, weight_3, hits / (2 * p * n) as balanced_accuracy
    from counts where p * n > 0)"""

BLEND_WEIGHT_SEARCH = f"with {_TOP_SCORES} select * from {_WEIGHT_TRIALS}"

TOP_THREE_BLENDS = f"""
with {_TOP_SCORES},
means as (select *, 'mean' as model, round((s[1] + s[2] + s[3]) / 3, 12) as score from top_scores),
cut as (select model, threshold from {best_threshold("(from means where target is not null)", "balanced_accuracy")}),
weights as (select 'mean' as model, * from {_WEIGHT_TRIALS} where place = 1)
select *, {status("score >= threshold")} from (
    select unnest(['simple', 'threshold', 'weighted']) as blend, founder_id,
           unnest([score, score, round(weight_1 * s[1] + weight_2 * s[2] + weight_3 * s[3], 12)]) as score,
           unnest([0.5, threshold, 0.5]) as threshold
    from means semi join founders_test using (founder_id) join cut using (model) join weights using (model))"""

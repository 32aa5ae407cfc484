"""DuckDB reference queries for the evaluation jobs."""

from tabwright.plans.inputs_sql import CURRENT_SCORES, LABELLED_SCORES, LABELS

CONFUSION_COUNTS = f"""
select model, count(*) filter (target = 1 and score >= 0.5) as tp, count(*) filter (target = 0 and score >= 0.5) as fp,
       count(*) filter (target = 1 and score < 0.5) as fn, count(*) filter (target = 0 and score < 0.5) as tn,
       (tp + tn) / count(*) as accuracy
from {LABELLED_SCORES} group by model"""

CONFUSION_MATRIX = f"""
select model, unnest(['Left', 'Stayed', 'Left', 'Stayed']) as actual,
       unnest(['Left', 'Left', 'Stayed', 'Stayed']) as predicted, unnest([tp, fp, fn, tn]) as n
from ({CONFUSION_COUNTS})"""

CLASSIFICATION_REPORT = f"""
with classes as (
    select model, report_row, coalesce(hits / nullif(n_predicted, 0), 0) as "precision",
           coalesce(hits / nullif(support, 0), 0) as recall,
           coalesce(2 * "precision" * recall / nullif("precision" + recall, 0), 0) as f1, support, accuracy
    from (select model, accuracy, unnest(['Left', 'Stayed']) as report_row, unnest([tp, tn]) as hits,
                 unnest([tp + fp, tn + fn]) as n_predicted, unnest([tp + fn, tn + fp]) as support
          from ({CONFUSION_COUNTS})))
select * from classes
union all
select model, 'macro', avg("precision"), avg(recall), avg(f1), sum(support)::bigint, accuracy from classes group by all
union all
select model, 'weighted', weighted_avg("precision", support), weighted_avg(recall, support),
       weighted_avg(f1, support), sum(support)::bigint, accuracy
from classes group by model, accuracy"""

_F1 = "coalesce(2 * tp / nullif(2 * tp + fp + fn, 0), 0)"

LEADERBOARD = f"""
select model, tp + fp + fn + tn as n, accuracy, {_F1} as f1, log_loss,
       rank() over (order by accuracy desc)::int as place
from ({CONFUSION_COUNTS})
join (select model, avg(-ln(greatest(case target when 1 then score else 1 - score end, 1e-15))) as log_loss
      from {LABELLED_SCORES} group by model) using (model)"""

# Compute AUC with the rank-sum (Mann-Whitney U) formula, assigning tied scores their mean rank.
ROC_AUC = f"""
select model, count(*) filter (target = 1) as n_left, count(*) filter (target = 0) as n_stayed,
       (sum(mean_rank * target) - n_left * (n_left + 1) / 2) / nullif(n_left * n_stayed, 0) as auc
from (select *, rank() over (partition by model order by score)
                + (count(*) over (partition by model, score) - 1) / 2 as mean_rank
      from {LABELLED_SCORES})
group by model"""

TOP_MODELS = f"""
select row_number() over (order by auc desc, config_order)::int as place, model, auc
from ({ROC_AUC}) join model_configs using (model) where auc is not null qualify place <= 3"""


def threshold_curve(scores_table: str) -> str:
    """Build SQL for confusion counts and metrics per model and candidate threshold from ``(model, target, score)``."""
    return f"""(
    with scores as materialized (select * from {scores_table}),
    steps as (
        select model, score as threshold, count(*) filter (target = 1) as p, count(*) filter (target = 0) as n
        from (select model, target, score from scores
              union all select distinct model, null, unnest([0.01, 0.99])::double from scores)
        group by all),
    counts as (
        select model, threshold, (sum(p) over upward)::bigint as tp, (sum(n) over upward)::bigint as fp,
               (sum(p) over (partition by model))::bigint - tp as fn,
               (sum(n) over (partition by model))::bigint - fp as tn
        from steps window upward as (partition by model order by threshold desc))
    select *, {_F1} as f1,
           (tp * (tn + fp) + tn * (tp + fn)) / nullif(2 * (tp + fn) * (tn + fp), 0) as balanced_accuracy
    from counts where threshold between 0.01::double and 0.99::double)"""


def best_threshold(scores_table: str, metric: str) -> str:
    """Build SQL that selects the ``threshold_curve`` row maximising ``metric`` for each model."""
    return f"""(
    select * from {threshold_curve(scores_table)} where {metric} is not null
    qualify row_number() over (partition by model order by {metric} desc, threshold desc) = 1)"""


THRESHOLD_CURVE = f"select * from {threshold_curve(LABELLED_SCORES)}"

BEST_F1_THRESHOLD = f"select model, threshold, f1, tp, fp, fn, tn from {best_threshold(LABELLED_SCORES, 'f1')}"

BEST_BALANCED_THRESHOLD = f"""
select model, threshold, balanced_accuracy, tp / (tp + fn) as left_recall, tn / (tn + fp) as stayed_recall
from {best_threshold(LABELLED_SCORES, "balanced_accuracy")}"""

SCORE_CALIBRATION = f"""
select *, sum(n * abs(mean_score - left_share)) over by_model / sum(n) over by_model as calibration_error
from (select model, len([edge for edge in [0.1, 0.2, 0.3, 0.4, 0.5, 0.6, 0.7, 0.8, 0.9]::double[]
                         if edge <= score])::int as bin,
             count(*) as n, avg(score) as mean_score, avg(target) as left_share
      from {LABELLED_SCORES} group by model, bin)
window by_model as (partition by model)"""

AUC_DIFFERENCES = f"""
with scores as (
    select * from {CURRENT_SCORES} join {LABELS} using (founder_id) join model_configs using (model)
), paired as (
    select a.model as model_a, b.model as model_b, founder_id, a.target,
           unnest(['a', 'b']) as side, unnest([a.score, b.score]) as score
    from scores a join scores b using (founder_id) where a.config_order < b.config_order
), shares as (
    select *, (
        (rank() over (everyone order by score) + count(*) over (everyone order by score))
        - (rank() over (own order by score) + count(*) over (own order by score))
    ) / 2 / (count(*) over everyone - count(*) over own) as others_below
    from paired
    window everyone as (partition by model_a, model_b, side), own as (partition by model_a, model_b, side, target)
), placements as (
    select model_a, model_b, target,
           max(if(target = 1, others_below, 1 - others_below)) filter (side = 'a') as a,
           max(if(target = 1, others_below, 1 - others_below)) filter (side = 'b') as b
    from shares group by model_a, model_b, founder_id, target
)
select model_a, model_b, count(*) filter (target = 1) as n_left, count(*) filter (target = 0) as n_stayed,
       avg(a) as auc_a, avg(b) as auc_b,
       sqrt(var_samp(a - b) filter (target = 1) / n_left + var_samp(a - b) filter (target = 0) / n_stayed) as std_error,
       abs(auc_a - auc_b) > 1.96 * std_error as is_significant
from placements where isfinite(a) group by model_a, model_b having n_left > 1 and n_stayed > 1"""

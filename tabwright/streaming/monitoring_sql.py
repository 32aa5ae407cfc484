"""DuckDB reference query for the daily table after the full score log has been processed."""

DAILY_PREDICTIONS = """
select model, scored_at::date as score_date, count(*) as n_events,
       count(*) - count(*) filter (score between 0 and 1) as n_invalid,
       count(*) filter (score between 0.5 and 1) as n_left, avg(score) filter (score between 0 and 1) as mean_score
from (select distinct * from model_scores) group by all"""

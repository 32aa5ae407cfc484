"""DuckDB reference queries for the submission jobs."""

from tabwright.plans.inputs_sql import CURRENT_SCORES, IS_LABELLED, status

HARD_VOTE = f"""
select *, {status("2 * n_left > n_votes")} from (
    select founder_id, count(*)::int as n_votes, (count(*) filter (retention_status = 'Left'))::int as n_left
    from (select distinct * from submission_rows)
    where {IS_LABELLED} and file_name in ('submission_GradientBoosting.csv', 'submission_RandomForest.csv',
                                          'submission_SVM.csv', 'submission_NeuralNetwork.csv')
    group by founder_id)"""

LABEL_FILE_AUDIT = f"""
select *, n_repeated + n_conflicting + n_bad_labels + n_unknown + n_absent = 0 as is_valid from (
    select file_name, count(*) as n_rows, count(*) - count(distinct founder_id) as n_repeated,
           count(distinct (founder_id, retention_status)) filter ({IS_LABELLED})
               - count(distinct founder_id) filter ({IS_LABELLED}) as n_conflicting,
           count(*) - count(*) filter ({IS_LABELLED}) as n_bad_labels,
           count(distinct founder_id) filter (not is_known) as n_unknown,
           (select count(*) from submission_template) - count(distinct founder_id) filter (is_known) as n_absent
    from (select *, founder_id in (select founder_id from submission_template) as is_known from submission_rows)
    group by file_name)"""

SUBMISSION_EXPORT = f"""
select founder_id, score, {status("score >= 0.5")}
from submission_template left join (from {CURRENT_SCORES} where model = 'boost_leaf') using (founder_id)"""

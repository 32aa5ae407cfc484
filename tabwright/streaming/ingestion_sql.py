"""DuckDB reference query for the ledger after all exports have been ingested."""

from tabwright.plans.ingestion_sql import CHECKED_LINES

INGESTION_LEDGER = f"""
select file_name, count(line_id) as n_lines, count(line_id) - count(reason) as n_loaded,
       count(*) filter (reason != 'empty_line') as n_rejected, count(*) filter (reason = 'empty_line') as n_empty
from (select distinct file_name from founder_csv_lines) left join {CHECKED_LINES} using (file_name)
group by file_name"""

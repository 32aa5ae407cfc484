"""DuckDB reference query for the contents of the score store after the full log is merged."""

from tabwright.plans.inputs_sql import CURRENT_SCORES

STORED_SCORES = f"select * from {CURRENT_SCORES}"

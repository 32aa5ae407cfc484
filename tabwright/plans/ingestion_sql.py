"""DuckDB reference queries for the ingestion jobs."""

from tabwright.plans.inputs_sql import CATEGORICAL_COLUMNS, NUMERIC_COLUMNS, names

_NUMERIC_COLUMNS = names(f"founder_id, {NUMERIC_COLUMNS}")
_STRING_COLUMNS = names(f"{CATEGORICAL_COLUMNS}, retention_status")
_DOUBLE_COLUMNS = (
    "monthly_revenue_generated",
    "num_dependents",
    "years_since_founding",
)

_LINES_CTE = """
split_lines as (
    select *, case when regexp_full_match(line_text || ',', '(("([^"]|"")*"|[^",]*),)+') then list_transform(
        regexp_extract_all(line_text || ',', '("(?:[^"]|"")*"|[^",]*),', 1),
        lambda f: case when f[1] = '"' then replace(f[2:-2], '""', '"') else f end) end as raw
    from founder_csv_lines),
headers as (select file_name, raw as header from split_lines where line_no = 1),
lines as materialized (
    select *, list_transform(raw, lambda f: case when not list_contains(
        ['', 'NA', 'N/A', 'n/a', 'NaN', 'nan', '-NaN', '-nan', 'NULL', 'null', 'None', '<NA>', '#NA', '#N/A',
         '#N/A N/A', '1.#IND', '-1.#IND', '1.#QNAN', '-1.#QNAN'], f) then f end) as fields
    from split_lines join headers using (file_name) where line_no > 1)"""


def _whole(expr: str) -> str:
    return f"(case when regexp_full_match({expr}, '[+-]?[0-9]+') then try_cast({expr} as bigint) end)"


def _parse_double(expr: str) -> str:
    return f"""(case when regexp_full_match({expr}, '[+-]?[0-9]+([.][0-9]+)?([eE][+-]?[0-9]+)?')
        and isfinite(try_cast({expr} as double)) then try_cast({expr} as double) end)"""


def _parse_number(name: str) -> str:
    return _parse_double(name) if name in _DOUBLE_COLUMNS else _whole(name)


_FIELDS = ", ".join(
    f"fields[list_position(header, '{name}')] as {name}"
    for name in _NUMERIC_COLUMNS + _STRING_COLUMNS
)
_PARSE_ERROR_CASES = " ".join(
    f"when {name} is not null and {_parse_number(name)} is null then 'unreadable_{name}'"
    for name in _NUMERIC_COLUMNS
)

CHECKED_LINES = f"""(
    with {_LINES_CTE}
    select *, case when line_text = '' then 'empty_line' when fields is null then 'broken_quoting'
                   when len(fields) > len(header) then 'too_many_fields' {_PARSE_ERROR_CASES}
                   when founder_id is null then 'no_founder_id' end as reason
    from (select *, {_FIELDS} from lines))"""

ACCEPTED_ROWS = f"""
select line_id, {", ".join(f"{_parse_number(name)} as {name}" for name in _NUMERIC_COLUMNS)}, {", ".join(_STRING_COLUMNS)}
from {CHECKED_LINES} where reason is null"""

REJECTED_LINES = f"""
select line_id, file_name, line_no, reason, line_text from {CHECKED_LINES} where reason != 'empty_line'"""

INFERRED_SCHEMAS = f"""
with {_LINES_CTE},
columns as (select file_name, unnest(header) as column_name, generate_subscripts(header, 1) as column_no from headers),
fields as (
    select file_name, column_no::int as column_no, column_name, line_id, fields[column_no] as text
    from columns left join (from lines where line_text != '' and len(fields) <= len(header)) using (file_name))
select file_name, column_no, column_name,
       case when count(line_id) > 0 and count({_whole("text")}) = count(line_id) then 'bigint'
            when count({_parse_double("text")}) = count(text) then 'double' else 'string' end as inferred_type,
       count(text) as n_present, count(line_id) - count(text) as n_missing
from fields group by all"""

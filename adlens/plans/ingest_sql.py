"""Expected-result SQL (DuckDB dialect) for raw-log and app-dictionary jobs."""

from adlens.plans.identity_sql import NOT_BLANK
from adlens.schema import AD_EVENT_FIELDS, NUMERIC_FIELDS

# Catalog lines -> (appname, app_key): tab fields 1 and 4 (0-based), trailing
# empty fields dropped, characters up to U+0020 trimmed from both ends.
CATALOG_PAIRS_SQL = r"""
SELECT regexp_replace(f[2], '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS appname,
       regexp_replace(f[5], '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS app_key
FROM (SELECT string_split(regexp_replace(line, '\t+$', ''), chr(9)) AS f FROM app_catalog)
WHERE len(f) >= 5
"""

APP_DICTIONARY_BUILD_SQL = CATALOG_PAIRS_SQL

APP_DICT_LOAD_SQL = f"""
SELECT app_key, max(appname) AS appname FROM (
  SELECT regexp_extract(l, '^\\((.*),([^,]*)\\)$', 1) AS appname,
         regexp_extract(l, '^\\((.*),([^,]*)\\)$', 2) AS app_key
  FROM (SELECT '(' || appname || ',' || app_key || ')' AS l FROM ({CATALOG_PAIRS_SQL}))
  WHERE regexp_matches(l, '^\\(.*,[^,]*\\)$'))
GROUP BY app_key
"""

APP_DICTIONARY_CONFLICTS_SQL = f"""
SELECT app_key, list_sort(list(DISTINCT appname)) AS names, count(*)::BIGINT AS lines
FROM ({CATALOG_PAIRS_SQL}) GROUP BY app_key HAVING count(DISTINCT appname) >= 2
"""

APP_COVERAGE_GAPS_SQL = f"""
SELECT appid, count(*)::BIGINT AS events FROM ad_events
WHERE appid NOT IN (SELECT app_key FROM ({CATALOG_PAIRS_SQL}) WHERE app_key IS NOT NULL)
GROUP BY appid
"""

DUPLICATE_LINE_REPORT_SQL = """
SELECT line, count(*)::BIGINT AS copies,
       arg_min(src_file, (src_file, line_no)) AS first_file,
       arg_min(line_no, (src_file, line_no)) AS first_line
FROM adlog_lines GROUP BY line HAVING count(*) >= 2
"""

LOG_SCAN_REJECTS_SQL = """
SELECT src_file, line_no, len(string_split(line, ','))::INTEGER AS n_fields
FROM adlog_lines WHERE len(string_split(line, ',')) < 85
"""

LATE_LINE_REPORT_SQL = """
SELECT src_file, line_no, requestdate, lag_seconds FROM (
  SELECT src_file, line_no, f[12] AS requestdate,
         date_diff('second', CASE WHEN regexp_matches(f[12], '^[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}$')
                             THEN try_strptime(f[12], '%Y-%m-%d %H:%M:%S') END,
                   try_strptime(regexp_extract(src_file, '(?:^|/)([0-9]{10})/', 1), '%Y%m%d%H'))::BIGINT AS lag_seconds
  FROM (SELECT src_file, line_no, string_split(line, ',') AS f FROM adlog_lines)
  WHERE len(f) >= 85)
WHERE lag_seconds > 0
"""

INGEST_REGION_EXPORT_SQL = """
SELECT count(*)::BIGINT AS ct, f[25] AS provincename, f[26] AS cityname
FROM (SELECT string_split(line, ',') AS f FROM adlog_lines) WHERE len(f) >= 85
GROUP BY 2, 3
"""


# ---- Audits, generated from the column layout ----------------------------

INT_OK = "(regexp_matches({v}, '^[+-]?[0-9]+$') AND TRY_CAST({v} AS BIGINT) BETWEEN -2147483648 AND 2147483647)"
DOUBLE_OK = (
    r"(regexp_matches(trim({v}), '^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?$')"
    " AND isfinite(TRY_CAST(trim({v}) AS DOUBLE)))"
)


def _parse_audit_row(pos: int, name: str, kind: str) -> str:
    v = f"f[{pos + 1}]"
    ok = (INT_OK if kind == "int" else DOUBLE_OK).format(v=v)
    return (
        f"SELECT '{name}' AS column_name, count_if({v} = '')::BIGINT AS empty, "
        f"count_if({v} <> '' AND NOT COALESCE({ok}, false))::BIGINT AS invalid FROM kept"
    )


LOG_PARSE_AUDIT_SQL = (
    "WITH kept AS (SELECT string_split(line, ',') AS f FROM adlog_lines WHERE len(string_split(line, ',')) >= 85)\n"
    + "\nUNION ALL\n".join(_parse_audit_row(pos, name, kind) for pos, name, kind in NUMERIC_FIELDS)
)


def _quality_row(name: str, kind: str) -> str:
    c = f'"{name}"'
    blanks = f"count_if({c} IS NOT NULL AND NOT regexp_matches({c}, '{NOT_BLANK}'))" if kind == "string" else "0"
    zeros = f"count_if({c} = 0)" if kind != "string" else "0"
    return (
        f"SELECT '{name}' AS column_name, count_if({c} IS NULL)::BIGINT AS nulls, "
        f"({blanks})::BIGINT AS blanks, ({zeros})::BIGINT AS zeros FROM ad_events"
    )


EVENT_QUALITY_AUDIT_SQL = "\nUNION ALL\n".join(_quality_row(name, kind) for name, kind in AD_EVENT_FIELDS)

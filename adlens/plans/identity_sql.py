"""Expected-result SQL (DuckDB dialect) for the device-identity reports.

``NOT_BLANK`` matches a character that is not Unicode white space, written
for RE2: ``\\s`` and ``\\x0B`` are the ASCII controls, ``\\p{Z}`` the space,
line and paragraph separators, plus U+0085.
"""

from adlens.schema import ID_COLUMNS as ID_ORDER

NOT_BLANK = r"[^\s\x0B\x{85}\p{Z}]"

USER_KEY_SQL = "COALESCE(" + ", ".join(
    f"CASE WHEN regexp_matches({c}, '{NOT_BLANK}') THEN {c} END" for c in ID_ORDER
) + ")"
ID_COLUMN_SQL = "COALESCE(" + ", ".join(
    f"CASE WHEN regexp_matches({c}, '{NOT_BLANK}') THEN '{c}' END" for c in ID_ORDER
) + ")"
# Strict layouts: two-digit fields, one separator kind, nothing around the text.
REQUEST_TIME_LAYOUT = (
    r"^[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}$|^[0-9]{4}/[0-9]{2}/[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}$"
)
REQUEST_TIME_SQL = (
    f"CASE WHEN regexp_matches(requestdate, '{REQUEST_TIME_LAYOUT}') THEN "
    "COALESCE(try_strptime(requestdate, '%Y-%m-%d %H:%M:%S'), try_strptime(requestdate, '%Y/%m/%d %H:%M:%S')) END"
)

USER_KEY_ASSIGN_SQL = f"""
SELECT sessionid, {USER_KEY_SQL} AS user_key, {ID_COLUMN_SQL} AS id_column
FROM ad_events WHERE {USER_KEY_SQL} IS NOT NULL
"""

EVENTS_WITH_DEVICE_ID_SQL = "SELECT sessionid, n_ids FROM (SELECT sessionid, (" + " + ".join(
    f"(COALESCE({c} <> '', false))::INTEGER" for c in ID_ORDER
) + ")::INTEGER AS n_ids FROM ad_events) WHERE n_ids > 0"

USER_ID_TYPE_MIX_SQL = f"""
SELECT id_column, count(DISTINCT user_key)::BIGINT AS users, count(*)::BIGINT AS events
FROM (SELECT {USER_KEY_SQL} AS user_key, {ID_COLUMN_SQL} AS id_column FROM ad_events)
WHERE user_key IS NOT NULL GROUP BY id_column
"""

TOP_DEVICES_BY_EVENTS_SQL = f"""
SELECT rank::INTEGER AS rank, user_key, events FROM (
  SELECT user_key, events, row_number() OVER (ORDER BY events DESC, user_key) AS rank
  FROM (SELECT {USER_KEY_SQL} AS user_key, count(*)::BIGINT AS events FROM ad_events
        WHERE {USER_KEY_SQL} IS NOT NULL GROUP BY 1))
WHERE rank <= 20
"""

HOURLY_ACTIVE_DEVICES_SQL = f"""
SELECT date_trunc('hour', ts) AS hour, count(*)::BIGINT AS events, count(DISTINCT user_key)::BIGINT AS devices
FROM (SELECT {REQUEST_TIME_SQL} AS ts, {USER_KEY_SQL} AS user_key FROM ad_events)
WHERE ts IS NOT NULL GROUP BY 1
"""

USER_ACTIVITY_SUMMARY_SQL = f"""
SELECT user_key, count(*)::BIGINT AS events, min(ts) AS first_seen, max(ts) AS last_seen,
       count(DISTINCT CASE WHEN regexp_matches(appid, '{NOT_BLANK}') THEN appid END)::BIGINT AS apps,
       count(DISTINCT CASE WHEN regexp_matches(provincename, '{NOT_BLANK}') THEN provincename END)::BIGINT AS provinces
FROM (SELECT *, {USER_KEY_SQL} AS user_key, {REQUEST_TIME_SQL} AS ts FROM ad_events)
WHERE user_key IS NOT NULL GROUP BY user_key
"""

STOPWORD_LIST_SQL = "SELECT DISTINCT word FROM stop_words"

PROFILE_STORE_READ_SQL = """
SELECT user_key, arg_max_null(tags, version) FILTER (WHERE family = 'fff') AS tags
FROM profile_store GROUP BY user_key
"""

PROFILE_STORE_COMPACT_SQL = """
SELECT user_key, family, arg_max_null(tags, version) AS tags, max(version) AS version
FROM profile_store GROUP BY user_key, family
"""

"""Expected-result SQL (DuckDB dialect) stating what the tag and profile jobs return.

The tag rules are spelled out once, as SQL over one event row, and every
profile report is written on top of them.
"""

from adlens.plans.identity_sql import NOT_BLANK, USER_KEY_SQL
from adlens.plans.ingest_sql import DOUBLE_OK, INT_OK
from adlens.plans.responses_sql import EVENT_AREAS_CTE
from adlens.schema import AD_EVENT_FIELDS

# The fixed tags of one event row (null where a rule gives no tag).
_FIXED_TAGS_SQL = f"""[
    CASE WHEN COALESCE(adspacetype, 0) >= 0 THEN printf('LC%02d', COALESCE(adspacetype, 0)) END,
    CASE WHEN regexp_matches(COALESCE(adspacetypename, ''), '{NOT_BLANK}') THEN 'LN' || adspacetypename END,
    'CN' || CAST(COALESCE(adplatformproviderid, 0) AS VARCHAR),
    CASE COALESCE(client, 0) WHEN 1 THEN 'D00010001' WHEN 2 THEN 'D00010002' WHEN 3 THEN 'D00010003'
         ELSE 'D00010004' END,
    CASE lower(COALESCE(networkmannername, '')) WHEN 'wifi' THEN 'D00020001' WHEN '4g' THEN 'D00020002'
         WHEN '3g' THEN 'D00020003' WHEN '2g' THEN 'D00020004' ELSE 'D00020005' END,
    CASE COALESCE(ispname, '') WHEN '移动' THEN 'D00030001' WHEN '联通' THEN 'D00030002'
         WHEN '电信' THEN 'D00030003' ELSE 'D00030004' END,
    CASE WHEN regexp_matches(COALESCE(provincename, ''), '{NOT_BLANK}') THEN 'ZP' || provincename END,
    CASE WHEN regexp_matches(COALESCE(cityname, ''), '{NOT_BLANK}') THEN 'ZC' || cityname END
]"""

# Every event row gets a row number, so repeated rows keep their own tags.
_EVENTS_SQL = f"""
events AS (
  SELECT row_number() OVER () AS row_id, sessionid, {USER_KEY_SQL} AS user_key, * EXCLUDE (sessionid)
  FROM ad_events
)"""

_KEYWORD_TOKENS_SQL = """
keyword_tokens AS (
  SELECT row_id, sessionid, user_key, 'K' || token AS tag
  FROM (
    SELECT row_id, sessionid, user_key, unnest(list_distinct(string_split(keywords, '|'))) AS token
    FROM events WHERE contains(COALESCE(keywords, ''), '|')
  )
  WHERE length(token) BETWEEN 3 AND 8
    AND token NOT IN (SELECT word FROM stop_words WHERE word IS NOT NULL)
)"""

EVENT_TAGS_CTE = f"""
WITH {_EVENTS_SQL},
{_KEYWORD_TOKENS_SQL},
fixed_tags AS (
  SELECT row_id, sessionid, user_key, unnest({_FIXED_TAGS_SQL}) AS tag FROM events WHERE user_key IS NOT NULL
),
event_tags AS (
  SELECT sessionid, user_key, tag FROM fixed_tags WHERE tag IS NOT NULL
  UNION ALL
  SELECT sessionid, user_key, tag FROM keyword_tokens WHERE user_key IS NOT NULL
),
profiles AS (
  SELECT user_key, tag, count(*)::BIGINT AS weight FROM event_tags GROUP BY user_key, tag
)"""

EVENT_TAGS_SQL = f"{EVENT_TAGS_CTE}\nSELECT sessionid, user_key, tag FROM event_tags"

KEYWORD_TAGS_SQL = f"WITH {_EVENTS_SQL},\n{_KEYWORD_TOKENS_SQL}\nSELECT sessionid, tag FROM keyword_tokens"

USER_PROFILES_SQL = f"{EVENT_TAGS_CTE}\nSELECT user_key, tag, weight FROM profiles"

PROFILE_BUILD_STORE_SQL = USER_PROFILES_SQL

TAG_EVENT_COUNTS_SQL = f"""{EVENT_TAGS_CTE}
SELECT tag, count(*)::BIGINT AS events, count(DISTINCT user_key)::BIGINT AS users FROM event_tags GROUP BY tag
"""

USER_TOP_TAGS_SQL = f"""{EVENT_TAGS_CTE}
SELECT user_key, rank::INTEGER AS rank, tag, weight FROM (
  SELECT *, row_number() OVER (PARTITION BY user_key ORDER BY weight DESC, tag) AS rank FROM profiles
) WHERE rank <= 3
"""

AUDIENCE_SEGMENT_SQL = f"""{EVENT_TAGS_CTE}
SELECT user_key, min(weight)::BIGINT AS min_weight FROM profiles
WHERE tag IN ('D00010002', 'D00020001') GROUP BY user_key HAVING count(*) = 2
"""

PROFILE_TEXT_EXPORT_SQL = f"""{EVENT_TAGS_CTE}
SELECT user_key, string_agg('(' || tag || ',' || CAST(weight AS VARCHAR) || ')', ',' ORDER BY tag) AS tags_text
FROM profiles GROUP BY user_key
"""

PROFILE_DRIFT_SQL = f"""{EVENT_TAGS_CTE},
newest AS (
  SELECT user_key, arg_max_null(tags, version) AS tags FROM profile_store WHERE family = 'fff' GROUP BY user_key
),
old AS (
  SELECT user_key, t.tag AS tag, max(t.weight)::BIGINT AS weight
  FROM (SELECT user_key, unnest(tags) AS t FROM newest) GROUP BY 1, 2
)
SELECT COALESCE(o.user_key, n.user_key) AS user_key, COALESCE(o.tag, n.tag) AS tag,
       o.weight AS old_weight, n.weight AS new_weight
FROM old o FULL OUTER JOIN profiles n ON o.user_key = n.user_key AND o.tag = n.tag
WHERE o.weight IS DISTINCT FROM n.weight
"""

PROFILE_MERGE_DECAY_SQL = f"""{EVENT_TAGS_CTE},
newest AS (
  SELECT user_key, arg_max_null(tags, version) AS tags FROM profile_store WHERE family = 'fff' GROUP BY user_key
),
old AS (
  SELECT user_key, t.tag AS tag, max(t.weight)::BIGINT AS weight
  FROM (SELECT user_key, unnest(tags) AS t FROM newest) GROUP BY 1, 2
)
SELECT * FROM (
  SELECT COALESCE(o.user_key, n.user_key) AS user_key, COALESCE(o.tag, n.tag) AS tag,
         (COALESCE(floor(o.weight * 0.9::DECIMAL(10, 4)), 0) + COALESCE(n.weight, 0))::BIGINT AS weight
  FROM old o FULL OUTER JOIN profiles n ON o.user_key = n.user_key AND o.tag = n.tag
) WHERE weight > 0
"""

BUSINESS_AREA_PROFILES_SQL = f"""{EVENT_TAGS_CTE},
{EVENT_AREAS_CTE}
SELECT user_key, tag, weight FROM profiles
UNION ALL
SELECT user_key, 'BA' || area AS tag, count(*)::BIGINT AS weight FROM event_areas GROUP BY user_key, area
"""

# Look-alike scores: cosine similarity of each device's tag vector to the sum
# of the unit vectors of the default segment's devices (iOS on wifi).
AUDIENCE_LOOKALIKE_SQL = f"""{EVENT_TAGS_CTE},
seeds AS (
  SELECT user_key FROM profiles WHERE tag IN ('D00010002', 'D00020001') GROUP BY user_key HAVING count(*) = 2
),
norms AS (SELECT user_key, sqrt(sum(weight::DOUBLE * weight)) AS norm FROM profiles GROUP BY user_key),
unit AS (SELECT p.user_key, p.tag, p.weight / n.norm AS w FROM profiles p JOIN norms n USING (user_key)),
centroid AS (SELECT tag, sum(w) AS c FROM unit WHERE user_key IN (SELECT user_key FROM seeds) GROUP BY tag),
centroid_norm AS (SELECT COALESCE(NULLIF(sqrt(sum(c * c)), 0), 1.0) AS n FROM centroid)
SELECT u.user_key, sum(u.w * c.c) / (SELECT n FROM centroid_norm) AS score,
       u.user_key IN (SELECT user_key FROM seeds) AS in_seed
FROM unit u JOIN centroid c USING (tag) GROUP BY u.user_key
"""

# The keyword-tag top 20. The job's counts are exact (well inside the error
# bound it promises), so exact SQL states its result, ties broken by tag.
APPROX_TOP_KEYWORD_TAGS_SQL = f"""WITH {_EVENTS_SQL},
{_KEYWORD_TOKENS_SQL}
SELECT tag, count(*)::DOUBLE AS est FROM keyword_tokens GROUP BY tag ORDER BY est DESC, tag LIMIT 20
"""


def _field_sql(at: int, name: str, kind: str) -> str:
    if kind == "string":
        return f'f[{at}] AS "{name}"'
    ok = (INT_OK if kind == "int" else DOUBLE_OK).format(v=f"f[{at}]")
    return f'CASE WHEN {ok} THEN TRY_CAST(f[{at}] AS {kind}) ELSE 0 END AS "{name}"'


_LINE_FIELDS_SQL = ", ".join(_field_sql(at, *field) for at, field in enumerate(AD_EVENT_FIELDS, 1))

LOG_TO_PROFILE_STORE_SQL = f"""
WITH ad_events AS (
  SELECT {_LINE_FIELDS_SQL} FROM (SELECT DISTINCT string_split(line, ',') AS f FROM adlog_lines) WHERE len(f) >= 85),
fresh AS ({USER_PROFILES_SQL}),
stored AS (
  SELECT user_key, unnest(arg_max_null(tags, version)) AS t FROM profile_store
  WHERE family = 'fff' AND user_key NOT IN (SELECT user_key FROM fresh) GROUP BY user_key)
SELECT user_key, tag, weight, true AS updated FROM fresh
UNION ALL
SELECT user_key, t.tag, max(t.weight), false FROM stored WHERE t.tag IS NOT NULL AND t.weight IS NOT NULL GROUP BY ALL
"""

"""Expected-result SQL (DuckDB dialect) for the final state of the streaming jobs.

Once every row has arrived, each stream must hold exactly what a batch
query over the whole table returns, however the rows were split into
micro-batches and however often the job restarted.
"""

from adlens.plans.funnel_sql import FUNNEL_BY_REGION_SQL, FUNNEL_MEASURES_SQL
from adlens.plans.identity_sql import REQUEST_TIME_SQL, USER_KEY_SQL
from adlens.plans.profiles_sql import USER_PROFILES_SQL
from adlens.plans.responses_sql import BUSINESS_AREA_TAGGING_SQL, POI_REPORT_SQL

STREAM_FUNNEL_BY_REGION_SQL = FUNNEL_BY_REGION_SQL

STREAM_HOURLY_FUNNEL_SQL = f"""
SELECT date_trunc('hour', ts) AS hour, {FUNNEL_MEASURES_SQL}
FROM (SELECT *, {REQUEST_TIME_SQL} AS ts FROM ad_events) WHERE ts IS NOT NULL GROUP BY 1
"""

STREAM_NEW_DEVICES_SQL = f"""
SELECT user_key, min(ts) AS first_seen, count(*)::BIGINT AS events
FROM (SELECT {USER_KEY_SQL} AS user_key, {REQUEST_TIME_SQL} AS ts FROM ad_events)
WHERE user_key IS NOT NULL GROUP BY user_key
"""

STREAM_POI_REPORT_SQL = POI_REPORT_SQL

STREAM_PROFILE_UPSERT_SQL = USER_PROFILES_SQL

STREAM_BUSINESS_AREA_TAGS_SQL = BUSINESS_AREA_TAGGING_SQL

STREAM_CLICK_ATTRIBUTION_SQL = f"""
SELECT sessionid, count(*) FILTER (requestmode = 2) > 0 AS has_impression,
       min(ts) FILTER (requestmode = 2) AS shown_at, min(ts) FILTER (requestmode = 3) AS clicked_at,
       date_diff('second', min(ts) FILTER (requestmode = 2), min(ts) FILTER (requestmode = 3)) AS delay_seconds
FROM (SELECT *, {REQUEST_TIME_SQL} AS ts FROM ad_events) WHERE requestmode IN (2, 3) AND iseffective = 1
GROUP BY sessionid HAVING count(*) FILTER (requestmode = 3) > 0
"""

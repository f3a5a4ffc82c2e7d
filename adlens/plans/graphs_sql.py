"""Expected-result SQL (DuckDB dialect) for the identity graph and per-group profiles.

The SQL states the result by brute force: a recursive walk over the id-to-id
edges reaches, from every id, every id of its group, and the group label is
the smallest id reached. That enumerates all pairs within each group, which
is fine for checking small tables; the Spark job instead propagates minimum
labels with pointer jumping.
"""

from adlens.plans.identity_sql import NOT_BLANK
from adlens.plans.profiles_sql import EVENT_TAGS_CTE
from adlens.schema import ID_COLUMNS

_ID_LIST_SQL = "list_distinct(list_filter([" + ", ".join(
    f"CASE WHEN regexp_matches({c}, '{NOT_BLANK}') THEN {c} END" for c in ID_COLUMNS
) + "], lambda x: x IS NOT NULL))"

_GRAPH_CTES = f"""
id_rows AS (
  SELECT {_ID_LIST_SQL} AS ids FROM ad_events
),
star AS (
  SELECT DISTINCT list_min(ids) AS hub, unnest(ids) AS id_value FROM id_rows WHERE len(ids) > 0
),
edges AS (
  SELECT hub AS src, id_value AS dst FROM star UNION SELECT id_value AS src, hub AS dst FROM star
),
walk(node, label) AS (
  SELECT DISTINCT id_value, id_value FROM star
  UNION
  SELECT e.dst, w.label FROM walk w JOIN edges e ON w.node = e.src
),
graph AS (
  SELECT node AS id_value, min(label) AS component FROM walk GROUP BY node
)"""

DEVICE_IDENTITY_GRAPH_SQL = f"WITH RECURSIVE {_GRAPH_CTES}\nSELECT id_value, component FROM graph"

UNIFIED_PROFILES_SQL = EVENT_TAGS_CTE.replace("WITH ", "WITH RECURSIVE ", 1) + f""",
{_GRAPH_CTES}
SELECT g.component, t.tag, count(*)::BIGINT AS weight
FROM event_tags t JOIN graph g ON t.user_key = g.id_value
GROUP BY g.component, t.tag
"""

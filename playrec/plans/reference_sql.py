"""Reference SQL (DuckDB dialect) for the jobs whose result can be stated exactly.

Each constant is a complete query over views named after the input tables
(``play_lines``, ``artist_lines``, ``alias_lines``, ``topic_log``, ``click_outbox``,
``listener_requests``). They are written independently of the Spark code, in the most
direct form (the AUC as an explicit pair join, the negative sampler as all N draws), so
that comparing the two checks the Spark formulation. Doubles may differ in the last bits;
compare them rounded.
"""

from __future__ import annotations

INT_FIELD = "'[+-]?[0-9]+'"

# Typed plays of good log lines, and the reason of each bad one.
_PLAYS = f"""
play_fields AS (
  SELECT value AS line, string_split(regexp_replace(value, ' +$', ''), ' ') AS f
  FROM play_lines
),
play_tagged AS (
  SELECT line,
    TRY_CAST(f[1] AS INTEGER) AS user_id,
    TRY_CAST(f[2] AS INTEGER) AS item_id,
    TRY_CAST(f[3] AS INTEGER) AS cnt,
    CASE
      WHEN line = '' THEN 'empty'
      WHEN len(f) <> 3 THEN 'field_count'
      WHEN NOT (regexp_full_match(f[1], {INT_FIELD}) AND regexp_full_match(f[2], {INT_FIELD})
                AND regexp_full_match(f[3], {INT_FIELD})) THEN 'not_integer'
      WHEN TRY_CAST(f[1] AS INTEGER) IS NULL OR TRY_CAST(f[2] AS INTEGER) IS NULL
           OR TRY_CAST(f[3] AS INTEGER) IS NULL THEN 'out_of_range'
    END AS reason
  FROM play_fields
),
plays AS (
  SELECT user_id, item_id, CAST(cnt AS DOUBLE) AS rating FROM play_tagged WHERE reason IS NULL
)"""

# Good alias lines, the last-line-wins alias map, and one-hop canonical plays.
_ALIASES = f"""
alias_fields AS (
  SELECT line_no, value AS line, string_split(regexp_replace(value, '\\t+$', ''), chr(9)) AS f
  FROM alias_lines
),
alias_tagged AS (
  SELECT line_no, line, TRY_CAST(f[1] AS INTEGER) AS alias_id, TRY_CAST(f[2] AS INTEGER) AS canonical_id,
    CASE
      WHEN len(f) < 2 THEN 'field_count'
      WHEN NOT (regexp_full_match(f[1], {INT_FIELD}) AND regexp_full_match(f[2], {INT_FIELD})) THEN 'not_integer'
      WHEN TRY_CAST(f[1] AS INTEGER) IS NULL OR TRY_CAST(f[2] AS INTEGER) IS NULL THEN 'out_of_range'
    END AS reason
  FROM alias_fields
  WHERE f[1] <> ''
),
aliases AS (SELECT line_no, alias_id, canonical_id FROM alias_tagged WHERE reason IS NULL),
alias_map AS (SELECT alias_id, arg_max(canonical_id, line_no) AS canonical_id FROM aliases GROUP BY alias_id),
canon AS (
  SELECT p.user_id, coalesce(m.canonical_id, p.item_id) AS item_id, p.item_id AS raw_item_id, p.rating
  FROM plays p LEFT JOIN alias_map m ON p.item_id = m.alias_id
)"""

_CATALOG = """
catalog AS (
  SELECT line_no,
    TRY_CAST(substr(value, 1, strpos(value, chr(9)) - 1) AS INTEGER) AS item_id,
    regexp_replace(substr(value, strpos(value, chr(9)) + 1), '^[\\x00-\\x20]+|[\\x00-\\x20]+$', '', 'g') AS name
  FROM artist_lines
  WHERE strpos(value, chr(9)) > 0
    AND regexp_full_match(substr(value, 1, strpos(value, chr(9)) - 1), '[+-]?[0-9]+')
    AND TRY_CAST(substr(value, 1, strpos(value, chr(9)) - 1) AS INTEGER) IS NOT NULL
)"""


def _h(*parts: str) -> str:
    """The seeded hash: first 8 hex digits of the MD5 of the ':'-joined parts."""
    return "('0x' || substr(md5(concat_ws(':', " + ", ".join(parts) + ")), 1, 8))::BIGINT"


_SPLIT = f"""
split AS (
  SELECT user_id, item_id, rating,
    CASE WHEN {_h("'split'", "'42'", "CAST(user_id AS VARCHAR)", "CAST(item_id AS VARCHAR)",
                  "CAST(CAST(rating AS BIGINT) AS VARCHAR)")} % 10000 < 9000
         THEN 'train' ELSE 'validation' END AS split
  FROM canon
),
universe AS (SELECT item_id, row_number() OVER (ORDER BY item_id) - 1 AS item_index FROM (SELECT DISTINCT item_id FROM split)),
positives AS (
  SELECT user_id, count(DISTINCT item_id) AS positives, count(*) AS rows
  FROM split WHERE split = 'validation' GROUP BY user_id
),
held_out AS (SELECT DISTINCT user_id, item_id FROM split WHERE split = 'validation'),
all_draws AS (
  SELECT p.user_id, p.positives, d.draw,
    {_h("'neg'", "'42'", "CAST(p.user_id AS VARCHAR)", "CAST(d.draw AS VARCHAR)")}
      % (SELECT count(*) FROM universe) AS item_index
  FROM positives p, range(0, (SELECT count(*) FROM universe)) d(draw)
),
accepted AS (
  SELECT a.user_id, a.positives, a.draw, u.item_id,
    row_number() OVER (PARTITION BY a.user_id ORDER BY a.draw) AS k
  FROM all_draws a JOIN universe u USING (item_index)
  WHERE NOT EXISTS (SELECT 1 FROM held_out h WHERE h.user_id = a.user_id AND h.item_id = u.item_id)
),
negatives AS (SELECT user_id, draw, item_id FROM accepted WHERE k <= positives),
item_train AS (SELECT item_id, sum(rating) AS total FROM split WHERE split = 'train' GROUP BY item_id),
pairs AS (
  SELECT user_id, item_id, 1 AS label FROM split WHERE split = 'validation'
  UNION ALL
  SELECT user_id, item_id, 0 AS label FROM negatives
)"""


def _with(*parts: str) -> str:
    return "WITH " + ",".join(parts) + "\n"


def _pair_auc(scored: str) -> str:
    """Per-user AUC by explicit (positive, negative) pairs of the scored pairs CTE."""
    return f"""
pos AS (SELECT user_id, score FROM {scored} WHERE label = 1 AND score IS NOT NULL AND NOT isnan(score)),
neg AS (SELECT user_id, score FROM {scored} WHERE label = 0 AND score IS NOT NULL AND NOT isnan(score)),
pc AS (SELECT user_id, count(*) AS positives FROM pos GROUP BY user_id),
nc AS (SELECT user_id, count(*) AS negatives FROM neg GROUP BY user_id),
wins AS (
  SELECT pos.user_id, sum(CASE WHEN pos.score > neg.score THEN 1 ELSE 0 END) AS wins
  FROM pos JOIN neg USING (user_id) GROUP BY pos.user_id
),
user_auc AS (
  SELECT pc.user_id, wins.wins / (pc.positives * nc.negatives) AS auc, pc.positives, nc.negatives
  FROM pc JOIN nc USING (user_id) JOIN wins USING (user_id)
)"""


PARSE_PLAY_LOG = _with(_PLAYS) + "SELECT user_id, item_id, rating FROM plays"

PLAY_LOG_REJECTS_REPORT = _with(_PLAYS) + """
SELECT reason, count(*) AS lines, min(line) AS example FROM play_tagged WHERE reason IS NOT NULL GROUP BY reason
"""

CLEAN_ARTIST_CATALOG = _with(_CATALOG) + "SELECT line_no, item_id, name FROM catalog"

PARSE_ALIAS_LINES = _with(_PLAYS, _ALIASES) + "SELECT line_no, alias_id, canonical_id FROM aliases"

BUILD_ALIAS_MAP = _with(_PLAYS, _ALIASES) + "SELECT alias_id, canonical_id FROM alias_map"

ALIAS_CONFLICT_REPORT = _with(_PLAYS, _ALIASES) + """
SELECT alias_id, count(DISTINCT canonical_id) AS targets, count(*) AS lines,
  arg_max(canonical_id, line_no) AS winner, list_sort(list(DISTINCT canonical_id)) AS target_list
FROM aliases GROUP BY alias_id HAVING count(DISTINCT canonical_id) >= 2
"""

CANONICALIZE_PLAYS = _with(_PLAYS, _ALIASES) + "SELECT user_id, item_id, raw_item_id, rating FROM canon"

# Chains followed one hop at a time, remembering the visited ids.
RESOLVE_ALIAS_CHAINS = _with(_PLAYS, _ALIASES) + """,
walk AS (
  SELECT * FROM (
    WITH RECURSIVE w(alias_id, cur, hops, visited, stopped) AS (
      SELECT alias_id, canonical_id, 1, [alias_id], false FROM alias_map
      UNION ALL
      SELECT w.alias_id, m.canonical_id, w.hops + 1, list_append(w.visited, w.cur), false
      FROM w JOIN alias_map m ON w.cur = m.alias_id
      WHERE NOT list_contains(w.visited, w.cur)
    )
    SELECT * FROM w
  )
),
last_step AS (SELECT alias_id, arg_max(cur, hops) AS cur, max(hops) AS hops, arg_max(visited, hops) AS visited FROM walk GROUP BY alias_id)
SELECT l.alias_id,
  CASE WHEN list_contains(l.visited, l.cur) THEN NULL ELSE l.cur END AS final_id,
  l.hops,
  list_contains(l.visited, l.cur) AS cyclic
FROM last_step l
"""

CANONICALIZE_PLAYS_FULL_CHAIN = (
    "WITH chains AS (" + RESOLVE_ALIAS_CHAINS + "),\n" + _PLAYS.strip() + ",\n" + _ALIASES.strip() + """
SELECT p.user_id,
  coalesce(CASE WHEN c.cyclic THEN m.canonical_id ELSE c.final_id END, p.item_id) AS item_id,
  p.item_id AS raw_item_id, p.rating
FROM plays p
LEFT JOIN chains c ON p.item_id = c.alias_id
LEFT JOIN alias_map m ON p.item_id = m.alias_id
"""
)

CATALOG_DUPLICATE_IDS = _with(_CATALOG) + """
SELECT item_id, count(*) AS lines, count(DISTINCT name) AS distinct_names, list_sort(list(DISTINCT name)) AS names
FROM catalog GROUP BY item_id HAVING count(*) >= 2
"""

LATEST_ARTIST_NAMES = _with(_CATALOG) + """
SELECT item_id, arg_max(name, line_no) AS name, max(line_no) AS line_no FROM catalog GROUP BY item_id
"""

# White space as Unicode defines it.
_WHITE_SPACE = r"[\t-\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+"

SUGGEST_ARTIST_ALIASES = _with(_PLAYS, _ALIASES, _CATALOG) + f""",
totals AS (SELECT item_id, sum(rating) AS plays FROM canon GROUP BY item_id),
named AS (
  SELECT item_id, name, trim(regexp_replace(lower(name), '{_WHITE_SPACE}', ' ', 'g')) AS key, coalesce(plays, 0) AS plays
  FROM (SELECT item_id, arg_max(name, line_no) AS name FROM catalog GROUP BY item_id) LEFT JOIN totals USING (item_id)
  WHERE item_id NOT IN (SELECT alias_id FROM alias_map)
),
ranked AS (
  SELECT *, first_value(item_id) OVER w AS best, first_value(plays) OVER w AS best_plays
  FROM named WHERE key <> '' WINDOW w AS (PARTITION BY key ORDER BY plays DESC, item_id)
)
SELECT item_id AS alias_id, best AS canonical_id, name, plays AS alias_plays, best_plays AS canonical_plays
FROM ranked WHERE item_id <> best
"""

# damerau_levenshtein counts bytes. One error changes at most eight, which narrows the pairs down before
# characters are compared: k is the number of equal characters that both names begin with.
MISSPELT_ARTIST_NAMES = _with(_PLAYS, _ALIASES, _CATALOG) + f""",
totals AS (SELECT item_id, sum(rating) AS plays FROM canon GROUP BY item_id),
named AS (
  SELECT item_id, name, trim(regexp_replace(lower(name), '{_WHITE_SPACE}', ' ', 'g')) AS key, coalesce(plays, 0) AS plays
  FROM (SELECT item_id, arg_max(name, line_no) AS name FROM catalog GROUP BY item_id) LEFT JOIN totals USING (item_id)
  WHERE item_id NOT IN (SELECT alias_id FROM alias_map)
),
chosen AS (
  SELECT * FROM named WHERE length(key) >= 4
  QUALIFY row_number() OVER (PARTITION BY key ORDER BY plays DESC, item_id) = 1
),
rests AS (
  -- Names one error apart are equal once at most one character is taken from each.
  SELECT DISTINCT item_id, left(key, i) || substring(key, i + 2) AS rest
  FROM (SELECT item_id, key, unnest(range(0, length(key) + 1)) AS i FROM chosen)
),
met AS (
  SELECT DISTINCT x.item_id AS x_id, y.item_id AS y_id FROM rests x JOIN rests y USING (rest) WHERE x.item_id <> y.item_id
),
close AS (
  SELECT a, b, len(list_filter(range(1, length(a.key) + 1), lambda i: left(a.key, i) = left(b.key, i))) AS k
  FROM met JOIN chosen a ON a.item_id = x_id JOIN chosen b ON b.item_id = y_id
  WHERE a.plays < b.plays OR (a.plays = b.plays AND a.item_id > b.item_id)
)
SELECT a.item_id AS alias_id, b.item_id AS canonical_id, a.name AS alias_name, b.name AS canonical_name,
  a.plays AS alias_plays, b.plays AS canonical_plays
FROM close
WHERE substring(a.key, k + 2) = substring(b.key, k + 2)
  OR substring(a.key, k + 1) = substring(b.key, k + 2)
  OR substring(a.key, k + 2) = substring(b.key, k + 1)
  OR (substring(a.key, k + 1, 1) = substring(b.key, k + 2, 1) AND substring(a.key, k + 2, 1) = substring(b.key, k + 1, 1)
      AND substring(a.key, k + 3) = substring(b.key, k + 3))
"""

ARTISTS_HEARD_TOGETHER = _with(_PLAYS, _ALIASES, _CATALOG) + """,
heard AS (SELECT DISTINCT user_id, item_id FROM canon),
counts AS (SELECT item_id, count(*) AS listeners FROM heard GROUP BY item_id),
latest AS (SELECT item_id, arg_max(name, line_no) AS name FROM catalog GROUP BY item_id),
users AS (SELECT count(DISTINCT user_id) AS n FROM heard),
pairs AS (
  SELECT a.item_id, b.item_id AS other_item_id, count(*) AS shared
  FROM heard a JOIN heard b ON a.user_id = b.user_id AND a.item_id <> b.item_id GROUP BY ALL
)
SELECT p.item_id, other_item_id, l.name, o.name AS other_name, c.listeners, shared,
  shared / c.listeners AS confidence, shared * n / (c.listeners * d.listeners) AS lift
FROM pairs p JOIN users ON shared >= 2 AND 100 * shared >= n
  JOIN counts c ON c.item_id = p.item_id JOIN counts d ON d.item_id = other_item_id
  LEFT JOIN latest l ON l.item_id = p.item_id LEFT JOIN latest o ON o.item_id = other_item_id
"""

ARTIST_LISTENER_COUNTS = _with(_PLAYS, _ALIASES) + """
SELECT item_id, count(DISTINCT user_id) AS listeners, count(*) AS lines, sum(rating) AS total_plays
FROM canon GROUP BY item_id
"""

ARTIST_PLAY_TOTALS = _with(_PLAYS, _ALIASES) + """
SELECT item_id, sum(rating) AS total_plays, count(*) AS lines FROM canon GROUP BY item_id
"""

TOP_ARTISTS_BY_LISTENERS = _with(_PLAYS, _ALIASES, _CATALOG) + """,
counts AS (SELECT item_id, count(DISTINCT user_id) AS listeners FROM canon GROUP BY item_id),
ranked AS (SELECT item_id, listeners, row_number() OVER (ORDER BY listeners DESC, item_id) AS position FROM counts),
latest AS (SELECT item_id, arg_max(name, line_no) AS name FROM catalog GROUP BY item_id)
SELECT CAST(position AS INTEGER) AS position, r.item_id, listeners, l.name
FROM ranked r LEFT JOIN latest l USING (item_id) WHERE position <= 100
"""

LISTENER_ACTIVITY_PROFILE = _with(_PLAYS, _ALIASES) + """,
per_item AS (SELECT user_id, item_id, sum(rating) AS plays FROM canon GROUP BY user_id, item_id),
top AS (SELECT user_id, max(plays) AS top_plays FROM per_item GROUP BY user_id)
SELECT c.user_id, count(*) AS lines, count(DISTINCT item_id) AS distinct_items, sum(rating) AS total_plays,
  max(rating) AS max_plays,
  CASE WHEN sum(rating) = 0 THEN NULL ELSE any_value(t.top_plays) / sum(rating) END AS top_share
FROM canon c JOIN top t USING (user_id) GROUP BY c.user_id
"""

PLAY_COUNT_DISTRIBUTION = _with(_PLAYS) + """,
b AS (
  SELECT rating,
    CASE WHEN rating <= 0 THEN -1 ELSE (SELECT max(e) FROM range(0, 40) r(e) WHERE pow(2, e) <= rating) END AS bucket
  FROM plays
)
SELECT CAST(bucket AS INTEGER) AS bucket, count(*) AS lines, sum(rating) AS plays,
  min(rating) AS min_rating, max(rating) AS max_rating
FROM b GROUP BY bucket
"""

ORPHAN_ARTIST_PLAYS = _with(_PLAYS, _ALIASES, _CATALOG) + """
SELECT item_id, count(*) AS lines, count(DISTINCT user_id) AS listeners, sum(rating) AS total_plays
FROM canon WHERE item_id NOT IN (SELECT item_id FROM catalog) GROUP BY item_id
"""

USER_DISTINCT_ARTISTS = _with(_PLAYS) + """
SELECT user_id, item_id, count(*) AS lines, sum(rating) AS total_rating FROM plays GROUP BY user_id, item_id
"""

NAMED_LISTENING_HISTORY = _with(_PLAYS, _CATALOG) + """,
totals AS (SELECT user_id, item_id, count(*) AS lines, sum(rating) AS total_rating FROM plays GROUP BY user_id, item_id),
names AS (SELECT DISTINCT item_id, name FROM catalog)
SELECT user_id, item_id, name, lines, total_rating FROM totals JOIN names USING (item_id)
"""

LISTENER_ARTIST_HISTORY = _with(_PLAYS, _CATALOG) + """,
names AS (SELECT DISTINCT item_id, name FROM catalog)
SELECT DISTINCT p.user_id, p.item_id, n.name
FROM plays p JOIN names n USING (item_id)
WHERE p.user_id IN (SELECT user_id FROM listener_requests)
"""

POPULARITY_TOP5_NAMED = _with(_PLAYS, _ALIASES, _CATALOG) + """,
totals AS (SELECT item_id, sum(rating) AS total_plays FROM canon GROUP BY item_id),
ranked AS (SELECT item_id, total_plays, row_number() OVER (ORDER BY total_plays DESC, item_id) AS position FROM totals),
names AS (SELECT DISTINCT item_id, name FROM catalog)
SELECT CAST(position AS INTEGER) AS position, item_id, total_plays, name
FROM ranked JOIN names USING (item_id) WHERE position <= 5
"""

HOLDOUT_SPLIT = _with(_PLAYS, _ALIASES, _SPLIT) + "SELECT user_id, item_id, rating, split FROM split"

# Hits of the five most played artists; the factor model's side depends on its fit.
POPULAR_HOLDOUT_HITS = _with(_PLAYS, _ALIASES, _SPLIT) + """,
popular AS (
  SELECT item_id FROM split WHERE split = 'train' GROUP BY item_id ORDER BY sum(rating) DESC, item_id LIMIT 5
),
per_user AS (
  SELECT user_id, count(*) AS items, count(*) FILTER (item_id IN (SELECT item_id FROM popular)) AS hits
  FROM (SELECT DISTINCT user_id, item_id FROM split WHERE split = 'validation')
  WHERE user_id IN (SELECT user_id FROM split WHERE split = 'train') GROUP BY user_id
)
SELECT count(*) AS users, avg(hits / 5) AS popularity_precision, avg(hits / items) AS popularity_recall FROM per_user
"""

HOLDOUT_SPLIT_SUMMARY = _with(_PLAYS, _ALIASES, _SPLIT) + """
SELECT split, count(*) AS rows, count(DISTINCT user_id) AS users, count(DISTINCT item_id) AS items,
  sum(rating) AS plays
FROM split GROUP BY split
"""

ITEM_UNIVERSE_INDEX = _with(_PLAYS, _ALIASES, _SPLIT) + "SELECT item_id, item_index FROM universe"

USER_HOLDOUT_POSITIVES = _with(_PLAYS, _ALIASES, _SPLIT) + "SELECT user_id, positives, rows FROM positives"

COLD_START_HOLDOUT_COVERAGE = _with(_PLAYS, _ALIASES, _SPLIT) + """,
tu AS (SELECT DISTINCT user_id FROM split WHERE split = 'train'),
ti AS (SELECT DISTINCT item_id FROM split WHERE split = 'train'),
v AS (
  SELECT user_id NOT IN (SELECT user_id FROM tu) AS cu, item_id NOT IN (SELECT item_id FROM ti) AS ci
  FROM split WHERE split = 'validation'
),
kinds AS (
  SELECT 'user' AS kind, count(*) AS validation_rows, count(*) FILTER (WHERE cu) AS cold_rows FROM v
  UNION ALL SELECT 'item', count(*), count(*) FILTER (WHERE ci) FROM v
  UNION ALL SELECT 'either', count(*), count(*) FILTER (WHERE cu OR ci) FROM v
)
SELECT kind, validation_rows, cold_rows,
  CASE WHEN validation_rows = 0 THEN NULL ELSE cold_rows / validation_rows END AS share
FROM kinds
"""

SAMPLE_NEGATIVE_ITEMS = _with(_PLAYS, _ALIASES, _SPLIT) + "SELECT user_id, draw, item_id FROM negatives"

NEGATIVE_SAMPLE_SHORTFALL = _with(_PLAYS, _ALIASES, _SPLIT) + """,
got AS (SELECT user_id, count(*) AS n FROM negatives GROUP BY user_id)
SELECT p.user_id, p.positives, coalesce(g.n, 0) AS negatives, p.positives - coalesce(g.n, 0) AS shortfall
FROM positives p LEFT JOIN got g USING (user_id) WHERE coalesce(g.n, 0) < p.positives
"""

SCORE_PAIRS_BY_POPULARITY = _with(_PLAYS, _ALIASES, _SPLIT) + """
SELECT p.user_id, p.item_id, p.label, coalesce(t.total, 0.0) AS score
FROM pairs p LEFT JOIN item_train t USING (item_id)
"""

_POPULARITY_SCORED = """,
scored AS (SELECT p.user_id, p.item_id, p.label, coalesce(t.total, 0.0) AS score FROM pairs p LEFT JOIN item_train t USING (item_id)),"""

PER_USER_POPULARITY_AUC = (
    _with(_PLAYS, _ALIASES, _SPLIT) + _POPULARITY_SCORED + _pair_auc("scored")
    + "SELECT user_id, auc, positives, negatives FROM user_auc\n"
)

POPULARITY_HOLDOUT_AUC = (
    _with(_PLAYS, _ALIASES, _SPLIT) + _POPULARITY_SCORED + _pair_auc("scored")
    + "SELECT avg(auc) AS auc, count(*) AS users FROM user_auc\n"
)

SAMPLED_AUC_FIXED_SCORER = (
    _with(_PLAYS, _ALIASES, _SPLIT)
    + """,
scored AS (
  SELECT user_id, item_id, label, CAST(item_id % 1000 AS DOUBLE) AS score
  FROM pairs WHERE item_id % 13 <> 0
),"""
    + _pair_auc("scored")
    + "SELECT avg(auc) AS auc, count(*) AS users FROM user_auc\n"
)

_USER_MESSAGES = """
msg AS (
  SELECT topic, "partition", "offset", "timestamp", value, try(decode(value)) AS v FROM topic_log
),
user_tagged AS (
  SELECT "partition", "offset", "timestamp", v,
    CASE
      WHEN v IS NULL OR NOT json_valid(v) OR json_type(v) <> 'OBJECT' THEN 'not_json'
      WHEN json_type(v, '$.uid') IS NULL OR json_type(v, '$.event_time') IS NULL
        OR json_type(v, '$.os_type') IS NULL OR json_type(v, '$.click_count') IS NULL THEN 'missing_field'
      WHEN json_type(v, '$.uid') = 'NULL' OR json_type(v, '$.event_time') = 'NULL'
        OR json_type(v, '$.os_type') = 'NULL' OR json_type(v, '$.click_count') = 'NULL' THEN 'null_field'
      WHEN NOT (json_type(v, '$.click_count') IN ('UBIGINT', 'BIGINT', 'DOUBLE')
        OR (json_type(v, '$.click_count') = 'VARCHAR'
            AND regexp_full_match(v->>'click_count', '[+-]?([0-9]+(\\.[0-9]*)?|\\.[0-9]+)([eE][+-]?[0-9]+)?')))
        THEN 'bad_click_count'
    END AS reason
  FROM msg WHERE topic = 'user-clicks'
),
user_docs AS (
  SELECT "partition", "offset", "timestamp", v->>'uid' AS uid, v->>'event_time' AS event_time,
    v->>'os_type' AS os_type, CAST(v->>'click_count' AS DOUBLE) AS click_count
  FROM user_tagged WHERE reason IS NULL
),
business_tagged AS (
  SELECT "partition", "offset", "timestamp", v,
    CASE
      WHEN v IS NULL OR NOT json_valid(v) OR json_type(v) <> 'OBJECT' THEN 'not_json'
      WHEN json_type(v, '$.os_type') IS NULL OR json_type(v, '$.click_count') IS NULL
        OR json_type(v, '$.event_time') IS NULL THEN 'missing_field'
      WHEN json_type(v, '$.os_type') = 'NULL' OR json_type(v, '$.click_count') = 'NULL'
        OR json_type(v, '$.event_time') = 'NULL' THEN 'null_field'
      WHEN NOT (json_type(v, '$.click_count') IN ('UBIGINT', 'BIGINT', 'DOUBLE')
        OR (json_type(v, '$.click_count') = 'VARCHAR'
            AND regexp_full_match(v->>'click_count', '[+-]?([0-9]+(\\.[0-9]*)?|\\.[0-9]+)([eE][+-]?[0-9]+)?')))
        THEN 'bad_click_count'
    END AS reason
  FROM msg WHERE topic = 'business-clicks'
),
business_docs AS (
  SELECT "partition", "offset", "timestamp", v->>'os_type' AS os_type,
    CAST(v->>'click_count' AS DOUBLE) AS click_count, v->>'event_time' AS event_time
  FROM business_tagged WHERE reason IS NULL
)"""

DECODE_USER_CLICKS = _with(_USER_MESSAGES) + """
SELECT "partition", "offset", uid, event_time, os_type, click_count FROM user_docs
"""

DECODE_BUSINESS_CLICKS = _with(_USER_MESSAGES) + """
SELECT "partition", "offset", os_type, click_count, event_time FROM business_docs
"""

RUN_CLICK_INGESTION = _with(_USER_MESSAGES) + """
SELECT 'user' AS collection, "partition", "offset", uid, event_time, os_type, click_count FROM user_docs
UNION ALL
SELECT 'business', "partition", "offset", NULL, event_time, os_type, click_count FROM business_docs
"""

INGEST_USER_CLICKS = DECODE_USER_CLICKS
INGEST_BUSINESS_CLICKS = DECODE_BUSINESS_CLICKS

READ_CLICK_COLLECTIONS = _with(_USER_MESSAGES) + """
SELECT 'user' AS collection, uid, event_time, os_type, click_count FROM user_docs
UNION ALL
SELECT 'business', NULL, event_time, os_type, click_count FROM business_docs
"""

CLICK_PAYLOAD_REJECTS = _with(_USER_MESSAGES) + """,
bad AS (
  SELECT 'user-clicks' AS topic, reason, "partition", "offset" FROM user_tagged WHERE reason IS NOT NULL
  UNION ALL
  SELECT 'business-clicks', reason, "partition", "offset" FROM business_tagged WHERE reason IS NOT NULL
)
SELECT topic, reason, count(*) AS messages,
  CAST(min({'p': "partition", 'o': "offset"}).p AS INTEGER) AS first_offset_partition,
  min({'p': "partition", 'o': "offset"}).o AS first_offset
FROM bad GROUP BY topic, reason
"""

LATE_CLICK_REPORT = _with(_USER_MESSAGES) + """,
lagged AS (
  SELECT CAST(timezone('UTC', "timestamp") AS DATE) AS day,
    CASE WHEN regexp_full_match(event_time, '-?[0-9]+')
      THEN epoch_us("timestamp") - TRY_CAST(event_time AS HUGEINT) * 1000 END AS lag_us
  FROM user_docs
)
SELECT day, count(*) AS messages, count(*) FILTER (WHERE lag_us > 3600000000) AS late,
  max(lag_us) / 1e6 AS max_lag_seconds
FROM lagged GROUP BY day
"""

TOPIC_PARTITION_THROUGHPUT_HOURLY = """
SELECT topic, "partition", date_trunc('hour', timezone('UTC', "timestamp")) AS hour, count(*) AS messages,
  sum(octet_length(value)) AS bytes, count(DISTINCT value) AS distinct_values
FROM topic_log GROUP BY ALL
"""

BUSINESS_CLICKS_BY_OS_HOUR = _with(_USER_MESSAGES) + """,
timed AS (
  SELECT os_type, click_count,
    CASE WHEN regexp_full_match(event_time,
      '(Mon|Tue|Wed|Thu|Fri|Sat|Sun) (Jan|Feb|Mar|Apr|May|Jun|Jul|Aug|Sep|Oct|Nov|Dec) [0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2} (UTC|GMT) [0-9]{4}')
      THEN date_trunc('hour', try_strptime(regexp_replace(event_time, ' GMT ', ' UTC '), '%a %b %d %H:%M:%S UTC %Y'))
    END AS hour
  FROM business_docs
)
SELECT os_type, hour, count(*) AS events, sum(click_count) AS clicks FROM timed GROUP BY os_type, hour
"""

USER_CLICKS_BY_OS_WINDOW = _with(_USER_MESSAGES) + """,
timed AS (
  SELECT os_type, click_count, TRY_CAST(event_time AS BIGINT) AS ms
  FROM user_docs WHERE regexp_full_match(event_time, '-?[0-9]+')
)
SELECT os_type, make_timestamp((ms - ((ms % 300000) + 300000) % 300000) * 1000) AS window_start,
  make_timestamp((ms - ((ms % 300000) + 300000) % 300000 + 300000) * 1000) AS window_end,
  count(*) AS events, sum(click_count) AS clicks
FROM timed WHERE ms IS NOT NULL GROUP BY ALL
"""

UID_CLICK_TOTALS = _with(_USER_MESSAGES) + """
SELECT uid, count(*) AS events, sum(click_count) AS clicks,
  min(CASE WHEN regexp_full_match(event_time, '-?[0-9]+') THEN TRY_CAST(event_time AS BIGINT) END) AS first_event_ms,
  max(CASE WHEN regexp_full_match(event_time, '-?[0-9]+') THEN TRY_CAST(event_time AS BIGINT) END) AS last_event_ms,
  count(DISTINCT os_type) AS os_types
FROM user_docs GROUP BY uid
"""

CLICK_SESSIONS = _with(_USER_MESSAGES) + """,
timed AS (
  SELECT uid, click_count, CAST(event_time AS HUGEINT) AS ms FROM user_docs
  WHERE regexp_full_match(event_time, '-?[0-9]+') AND TRY_CAST(event_time AS BIGINT) IS NOT NULL
),
opened AS (
  SELECT *, coalesce(ms - lag(ms) OVER (PARTITION BY uid ORDER BY ms) > 1800000, true) AS opens FROM timed
),
numbered AS (
  SELECT *, sum(CAST(opens AS INTEGER)) OVER (PARTITION BY uid ORDER BY ms ROWS UNBOUNDED PRECEDING) AS session FROM opened
)
SELECT uid, CAST(min(ms) AS BIGINT) AS start_ms, CAST(max(ms) AS BIGINT) AS end_ms, count(*) AS events, sum(click_count) AS clicks
FROM numbered GROUP BY uid, session
"""

DEDUPE_RESENT_CLICKS = _with(_USER_MESSAGES) + """,
resends AS (
  SELECT DISTINCT a.topic, a."partition", a."offset"
  FROM msg a JOIN msg b
    ON a.topic = b.topic AND a."partition" = b."partition" AND a.value = b.value AND b."offset" < a."offset"
   AND epoch_us(a."timestamp") - epoch_us(b."timestamp") BETWEEN 0 AND 60000000
),
docs AS (
  SELECT 'user' AS collection, 'user-clicks' AS topic, "partition", "offset", uid, event_time, os_type, click_count FROM user_docs
  UNION ALL
  SELECT 'business', 'business-clicks', "partition", "offset", NULL, event_time, os_type, click_count FROM business_docs
)
SELECT collection, "partition", "offset", uid, event_time, os_type, click_count
FROM docs d WHERE NOT EXISTS (
  SELECT 1 FROM resends r WHERE r.topic = d.topic AND r."partition" = d."partition" AND r."offset" = d."offset")
"""

_OUTBOX = """
ob AS (SELECT * FROM click_outbox),
user_ok AS (
  SELECT * FROM ob WHERE kind = 'user' AND uid IS NOT NULL AND os_type IS NOT NULL AND click_count IS NOT NULL
    AND event_ts IS NOT NULL AND isfinite(click_count)
),
business_ok AS (
  SELECT * FROM ob WHERE kind = 'business' AND os_type IS NOT NULL AND click_count IS NOT NULL
    AND event_ts IS NOT NULL AND isfinite(click_count)
)"""

OUTBOX_ROUND_TRIP = _with(_OUTBOX) + """
SELECT event_id, 'user' AS collection, uid, CAST(CAST(floor(epoch_us(event_ts) / 1000) AS BIGINT) AS VARCHAR) AS event_time, os_type, click_count
FROM user_ok
UNION ALL
SELECT event_id, 'business', NULL, strftime(timezone('UTC', event_ts), '%a %b %d %H:%M:%S UTC %Y'), os_type, click_count
FROM business_ok
"""

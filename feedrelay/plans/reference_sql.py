"""DuckDB SQL that states what the core jobs return, used by the tests.

Each constant is a complete query over the raw tables registered as views
under their own names (feed_snapshots, story_fetches, posted_links,
chat_messages, chat_reactions, status_polls), with the session time zone UTC.
The SQL is a second, independent statement of each rule: it decodes JSON with
DuckDB's parser, looks stories up with an ASOF join and ranks requests with
plain windows.
"""

# Curator's chat id, link prefixes and marker texts, as in feedrelay.config.
_CURATOR = "'1117400261459046400'"
_ITEM = "'https://news.feedsite.example/item?id='"
_PATTERN = r"'(?:https?://)?news\.feedsite\.example/item\?id=([0-9]+)'"

# One chosen body per ranking and whether it decodes to an id array.
SNAPSHOT_CTE = f"""
snap_one AS (
  SELECT feed_id, snapshot_ts, max(body) AS body FROM feed_snapshots GROUP BY feed_id, snapshot_ts
),
snap_json AS (
  SELECT *, body IS NOT NULL AND json_valid(body) AS is_json FROM snap_one
),
snap_dec AS (
  SELECT feed_id, snapshot_ts, body,
    CASE WHEN NOT is_json THEN false
         WHEN json_type(body) = 'NULL' THEN true
         WHEN json_type(body) <> 'ARRAY' THEN false
         ELSE coalesce(list_bool_and(list_transform(
                json_extract(body, '$[*]'),
                lambda x: json_type(x) IN ('UBIGINT', 'BIGINT') AND TRY_CAST(x::VARCHAR AS BIGINT) IS NOT NULL)), true)
    END AS valid
  FROM snap_json
),
snap_ids AS (
  SELECT feed_id, snapshot_ts, body, valid,
    CASE WHEN valid AND json_type(body) = 'ARRAY'
         THEN list_transform(json_extract(body, '$[*]'), lambda x: x::VARCHAR::BIGINT)
         WHEN valid THEN []::BIGINT[] END AS ids
  FROM snap_dec
)"""

# Valid story versions, decoded with DuckDB's JSON parser: keys match ignoring
# case, the last of repeated keys wins, and every record field must have its
# JSON type.
STORY_CTE = f"""
f_rows AS (
  SELECT row_number() OVER () AS rid, item_id, fetched_ts, body
  FROM (SELECT DISTINCT item_id, fetched_ts, body FROM story_fetches)
),
f_obj AS (
  SELECT * FROM f_rows
  WHERE body IS NOT NULL AND json_valid(body) AND json_type(body) = 'OBJECT'
),
f_kv AS (
  SELECT rid, lower(e.key) AS k, e.value AS v, e.type AS t, e.id AS o
  FROM f_obj, json_each(f_obj.body) AS e
  WHERE lower(e.key) IN ('by', 'descendants', 'id', 'kids', 'score', 'time', 'title', 'type', 'url')
),
f_last AS (
  SELECT * FROM f_kv QUALIFY row_number() OVER (PARTITION BY rid, k ORDER BY o DESC) = 1
),
f_typed AS (
  SELECT rid, k, v, t,
    CASE
      WHEN t = 'NULL' THEN true
      WHEN k IN ('descendants', 'id', 'score', 'time')
        THEN t IN ('UBIGINT', 'BIGINT') AND TRY_CAST(v::VARCHAR AS BIGINT) IS NOT NULL
      WHEN k IN ('by', 'title', 'type', 'url') THEN t = 'VARCHAR'
      ELSE t = 'ARRAY' AND coalesce(list_bool_and(list_transform(json_extract(v, '$[*]'),
             lambda x: json_type(x) IN ('UBIGINT', 'BIGINT') AND TRY_CAST(x::VARCHAR AS BIGINT) IS NOT NULL)), true)
    END AS ok
  FROM f_last
),
f_dec AS (
  SELECT o.rid, o.item_id, o.fetched_ts,
    coalesce(bool_and(ok), true) AS types_ok,
    coalesce(max(CASE WHEN k = 'id' AND t IN ('UBIGINT', 'BIGINT') THEN TRY_CAST(v::VARCHAR AS BIGINT) END), 0) AS id,
    coalesce(max(CASE WHEN k = 'by' AND t = 'VARCHAR' THEN v ->> '$' END), '') AS author,
    coalesce(max(CASE WHEN k = 'time' AND t IN ('UBIGINT', 'BIGINT') THEN TRY_CAST(v::VARCHAR AS BIGINT) END), 0) AS created_s,
    coalesce(max(CASE WHEN k = 'descendants' AND t IN ('UBIGINT', 'BIGINT') THEN TRY_CAST(v::VARCHAR AS BIGINT) END), 0) AS n_comments,
    coalesce(max(CASE WHEN k = 'score' AND t IN ('UBIGINT', 'BIGINT') THEN TRY_CAST(v::VARCHAR AS BIGINT) END), 0) AS score,
    coalesce(max(CASE WHEN k = 'title' AND t = 'VARCHAR' THEN v ->> '$' END), '') AS title,
    coalesce(max(CASE WHEN k = 'url' AND t = 'VARCHAR' THEN v ->> '$' END), '') AS url,
    coalesce(max(CASE WHEN k = 'type' AND t = 'VARCHAR' THEN v ->> '$' END), '') AS type,
    coalesce(max(CASE WHEN k = 'kids' AND t = 'ARRAY' AND ok
                      THEN list_transform(json_extract(v, '$[*]'), lambda x: x::VARCHAR::BIGINT) END),
             []::BIGINT[]) AS kids
  FROM f_obj o LEFT JOIN f_typed USING (rid)
  GROUP BY o.rid, o.item_id, o.fetched_ts
),
versions AS (
  SELECT DISTINCT item_id, fetched_ts, author, created_s, n_comments, kids, score, title, url, type
  FROM f_dec WHERE types_ok AND id <> 0 AND id = item_id
),
version_pick AS (
  SELECT * FROM versions
  QUALIFY row_number() OVER (PARTITION BY item_id, fetched_ts
                             ORDER BY score DESC, n_comments DESC, title DESC, url DESC, author DESC) = 1
)"""

SAMPLE_CTE = """
sample AS (
  SELECT feed_id, date_trunc('hour', snapshot_ts) AS hour_start, snapshot_ts, body
  FROM (SELECT DISTINCT feed_id, snapshot_ts, body FROM feed_snapshots)
  QUALIFY row_number() OVER (PARTITION BY feed_id, date_trunc('hour', snapshot_ts)
                             ORDER BY snapshot_ts, body DESC NULLS LAST) = 1
),
sample_dec AS (
  SELECT s.feed_id, s.hour_start, s.snapshot_ts, d.valid, d.ids
  FROM sample s JOIN snap_ids d ON d.feed_id = s.feed_id AND d.snapshot_ts = s.snapshot_ts
),
front AS (
  SELECT feed_id, hour_start, snapshot_ts, pos, ids[pos] AS item_id
  FROM (SELECT *, generate_subscripts(ids, 1) AS pos FROM sample_dec WHERE valid)
  WHERE pos <= 30
),
looked AS (
  SELECT f.*, v.fetched_ts, v.author, v.created_s, v.n_comments, v.score, v.title, v.url
  FROM front f ASOF LEFT JOIN version_pick v ON f.item_id = v.item_id AND f.snapshot_ts >= v.fetched_ts
),
gate AS (
  SELECT feed_id, hour_start, snapshot_ts, count(*) AS n_positions,
         count(*) FILTER (WHERE fetched_ts IS NULL) AS n_failed,
         min(pos) FILTER (WHERE fetched_ts IS NULL) AS failed_pos
  FROM looked GROUP BY ALL
)"""

HOURLY_SNAPSHOT_SAMPLE = "WITH" + SAMPLE_CTE.split(",\nsample_dec")[0] + "\nSELECT * FROM sample"

SNAPSHOT_INGEST = f"""WITH {SNAPSHOT_CTE}
SELECT feed_id, snapshot_ts, CAST(pos AS INTEGER) AS pos, ids[pos] AS item_id
FROM (SELECT *, generate_subscripts(ids, 1) AS pos FROM snap_ids WHERE valid)"""

STORY_INGEST = f"""WITH {STORY_CTE}
SELECT * FROM versions"""

STORY_CURRENT = f"""WITH {STORY_CTE},
latest AS (
  SELECT * FROM versions
  QUALIFY row_number() OVER (PARTITION BY item_id ORDER BY fetched_ts DESC, score DESC, n_comments DESC,
                             title DESC, url DESC, author DESC) = 1
),
stats AS (SELECT item_id, min(fetched_ts) AS first_fetched_ts, count(*) AS n_versions FROM versions GROUP BY 1)
SELECT l.item_id, l.fetched_ts, s.first_fetched_ts, s.n_versions, l.author, l.created_s, l.n_comments,
       l.kids, l.score, l.title, l.url, l.type
FROM latest l JOIN stats s USING (item_id)"""

STORY_LOOKUP = f"""WITH {SNAPSHOT_CTE}, {STORY_CTE}, {SAMPLE_CTE}
SELECT feed_id, snapshot_ts, CAST(pos AS INTEGER) AS pos, item_id, fetched_ts IS NOT NULL AS found,
       fetched_ts, author, created_s, n_comments, score, title, url
FROM looked"""

SNAPSHOT_GATE = f"""WITH {SNAPSHOT_CTE}, {STORY_CTE}, {SAMPLE_CTE}
SELECT g.feed_id, g.snapshot_ts, CAST(g.n_positions AS INTEGER) AS n_positions, g.n_failed = 0 AS passed,
       CAST(g.n_failed AS INTEGER) AS n_failed, CAST(g.failed_pos AS INTEGER) AS failed_pos, l.item_id AS failed_item_id
FROM gate g LEFT JOIN looked l
  ON l.feed_id = g.feed_id AND l.snapshot_ts = g.snapshot_ts AND l.pos = g.failed_pos"""

# Scheduled requests decided among themselves: the first request of a URL is
# posted unless the ledger has the URL; every later ordinary request is a
# duplicate.
SCHEDULED_CURATION = f"""WITH {SNAPSHOT_CTE}, {STORY_CTE}, {SAMPLE_CTE},
top AS (
  SELECT l.feed_id, l.hour_start, l.snapshot_ts, l.item_id, l.title AS full_title,
         CASE WHEN l.url = '' THEN {_ITEM} || l.item_id ELSE l.url END AS url
  FROM looked l JOIN gate g USING (feed_id, hour_start, snapshot_ts)
  WHERE l.pos = 1 AND g.n_failed = 0
),
req AS (
  SELECT *, 'scheduled:' || feed_id || ':' || strftime(snapshot_ts, '%Y-%m-%d %H:%M:%S.%f') AS request_id FROM top
),
ledger AS (SELECT url, count(*) AS n FROM posted_links WHERE url IS NOT NULL GROUP BY url),
ranked AS (
  SELECT r.*, coalesce(ledger.n, 0) AS ledger_n,
         row_number() OVER (PARTITION BY r.url ORDER BY r.snapshot_ts, r.request_id) AS url_rank
  FROM req r LEFT JOIN ledger USING (url)
),
decided AS (
  SELECT *, CASE WHEN url_rank = 1 AND ledger_n = 0 THEN 'posted' ELSE 'duplicate' END AS outcome,
         ledger_n + CASE WHEN url_rank > 1 AND ledger_n = 0 THEN 1 ELSE 0 END AS n_matches
  FROM ranked
),
fitted AS (
  SELECT *, CASE WHEN octet_length(encode(full_title)) <= 80 THEN full_title
                 ELSE left(full_title, CAST(len(list_filter(range(1, 81),
                      lambda i: octet_length(encode(left(full_title, i))) <= 80)) AS BIGINT)) END AS title
  FROM decided
)
SELECT s.feed_id, s.hour_start, s.snapshot_ts,
  CASE WHEN NOT s.valid THEN 'error' WHEN len(s.ids) = 0 THEN 'empty' WHEN g.n_failed > 0 THEN 'error'
       ELSE f.outcome END AS outcome,
  CASE WHEN NOT s.valid THEN 'decode' WHEN len(s.ids) > 0 AND g.n_failed > 0 THEN 'lookup' END AS stage,
  CASE WHEN NOT s.valid OR len(s.ids) = 0 THEN NULL WHEN g.n_failed > 0 THEN fl.item_id ELSE f.item_id END AS item_id,
  f.url, f.title,
  CASE WHEN f.outcome = 'posted' THEN CAST(('0x' || substr(md5(f.request_id), 1, 15)) AS BIGINT) END AS post_id,
  CASE WHEN f.outcome = 'duplicate' THEN f.n_matches END AS n_matches
FROM sample_dec s
LEFT JOIN gate g USING (feed_id, hour_start, snapshot_ts)
LEFT JOIN looked fl ON fl.feed_id = g.feed_id AND fl.snapshot_ts = g.snapshot_ts AND fl.pos = g.failed_pos
LEFT JOIN fitted f ON f.feed_id = s.feed_id AND f.hour_start = s.hour_start"""

CHAT_MESSAGE_INGEST = f"""
SELECT message_id, channel_id, author_id, ts, author_id = {_CURATOR} AS is_own,
  CAST(len(embeds) AS INTEGER) AS n_cards, embeds[1].title AS first_title, embeds[1].footer.text AS first_footer,
  TRY_CAST(nullif(regexp_extract(content, {_PATTERN}, 1), '') AS BIGINT) AS item_ref,
  coalesce(contains(embeds[1].title, 'dupe(s) found for'), false) AS is_report,
  CASE WHEN coalesce(contains(embeds[1].title, 'dupe(s) found for'), false)
       THEN TRY_CAST(nullif(regexp_extract(embeds[1].footer.text, {_PATTERN}, 1), '') AS BIGINT) END AS report_item
FROM chat_messages"""

MANUAL_REQUESTS = f"""
SELECT 'manual:' || channel_id || ':' || message_id AS request_id, channel_id, message_id, author_id, ts,
       TRY_CAST(nullif(regexp_extract(content, {_PATTERN}, 1), '') AS BIGINT) AS item_id
FROM chat_messages
WHERE author_id <> {_CURATOR}
  AND TRY_CAST(nullif(regexp_extract(content, {_PATTERN}, 1), '') AS BIGINT) IS NOT NULL"""

OVERRIDE_REQUESTS = f"""
WITH r AS (SELECT DISTINCT * FROM chat_reactions)
SELECT 'override:' || r.reaction_id AS request_id, r.reaction_id, r.user_id, r.ts, r.message_id AS report_message_id,
       TRY_CAST(nullif(regexp_extract(m.embeds[1].footer.text, {_PATTERN}, 1), '') AS BIGINT) AS item_id
FROM r JOIN chat_messages m ON m.channel_id = r.channel_id AND m.message_id = r.message_id
WHERE r.user_id <> {_CURATOR} AND r.emoji = chr(9197) || chr(65039)
  AND coalesce(contains(m.embeds[1].title, 'dupe(s) found for'), false)
  AND TRY_CAST(nullif(regexp_extract(m.embeds[1].footer.text, {_PATTERN}, 1), '') AS BIGINT) IS NOT NULL"""

# Rising edges: the previous value is the previous poll's flag (null as
# false), failed polls included; failed polls always emit an error.
RISING_EDGES = """
WITH p AS (
  SELECT *, coalesce(has_new, false) AS flag,
         coalesce(lag(coalesce(has_new, false)) OVER (PARTITION BY account_id ORDER BY ts, poll_id), false) AS prev
  FROM status_polls
)
SELECT poll_id, account_id, ts, CASE WHEN error IS NOT NULL THEN 'error' ELSE 'alert' END AS kind, error
FROM p WHERE error IS NOT NULL OR (flag AND NOT prev)"""

POLL_INGEST = """
SELECT poll_id, account_id, ts,
  row_number() OVER (PARTITION BY account_id ORDER BY ts, poll_id) AS seq,
  error IS NOT NULL AS failed, coalesce(has_new, false) AS flag,
  coalesce(max(ts) OVER (PARTITION BY account_id ORDER BY poll_id ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) > ts,
           false) AS late,
  CAST(floor(epoch_us(ts - lag(ts) OVER (PARTITION BY account_id ORDER BY ts, poll_id)) / 1000000) AS BIGINT) AS gap_s
FROM status_polls"""

LEDGER_URL_COLLISIONS = """
SELECT url, count(*) AS n_posts, count(DISTINCT user_name) AS n_users, min(created_ts) AS first_created_ts,
       max(created_ts) AS last_created_ts, sum(sats) AS total_sats, count(request_id) AS n_relayed
FROM posted_links WHERE url IS NOT NULL GROUP BY url HAVING count(*) >= 2"""

EXTRACT_ITEM_REFS = f"""
SELECT message_id, channel_id, TRY_CAST(nullif(regexp_extract(content, {_PATTERN}, 1), '') AS BIGINT) AS item_id
FROM chat_messages
WHERE TRY_CAST(nullif(regexp_extract(content, {_PATTERN}, 1), '') AS BIGINT) IS NOT NULL"""

RELATIVE_AGE = """
WITH d AS (
  SELECT post_id, created_ts,
         CAST(floor(epoch_us(TIMESTAMPTZ '2026-03-16 00:00:00+00') / 1000000)
              - floor(epoch_us(created_ts) / 1000000) AS BIGINT) AS age_s
  FROM posted_links
),
u AS (
  SELECT *, abs(age_s) AS m,
    CASE WHEN abs(age_s) >= 31536000 THEN 'year' WHEN abs(age_s) >= 2592000 THEN 'month'
         WHEN abs(age_s) >= 604800 THEN 'week' WHEN abs(age_s) >= 86400 THEN 'day'
         WHEN abs(age_s) >= 3600 THEN 'hour' WHEN abs(age_s) >= 60 THEN 'minute' ELSE 'second' END AS unit,
    CASE WHEN abs(age_s) >= 31536000 THEN 31536000 WHEN abs(age_s) >= 2592000 THEN 2592000
         WHEN abs(age_s) >= 604800 THEN 604800 WHEN abs(age_s) >= 86400 THEN 86400
         WHEN abs(age_s) >= 3600 THEN 3600 WHEN abs(age_s) >= 60 THEN 60 ELSE 1 END AS len
  FROM d
)
SELECT post_id, created_ts, age_s,
  CASE WHEN age_s = 0 THEN 'now'
       ELSE CAST(m // len AS VARCHAR) || ' ' || unit || CASE WHEN m // len = 1 THEN '' ELSE 's' END
            || CASE WHEN age_s > 0 THEN ' ago' ELSE ' from now' END END AS age
FROM u"""

FIT_TITLES = f"""WITH {STORY_CTE},
cur AS (
  SELECT * FROM versions
  QUALIFY row_number() OVER (PARTITION BY item_id ORDER BY fetched_ts DESC, score DESC, n_comments DESC,
                             title DESC, url DESC, author DESC) = 1
),
fit AS (
  SELECT item_id, title,
    CASE WHEN octet_length(encode(title)) <= 80 THEN title
         ELSE left(title, CAST(len(list_filter(range(1, 81), lambda i: octet_length(encode(left(title, i))) <= 80)) AS BIGINT))
    END AS fitted_title
  FROM cur
)
SELECT item_id, title, fitted_title, CAST(octet_length(encode(title)) AS INTEGER) AS bytes_in,
       CAST(octet_length(encode(fitted_title)) AS INTEGER) AS bytes_out
FROM fit"""

EFFECTIVE_URLS = f"""WITH {STORY_CTE},
cur AS (
  SELECT * FROM versions
  QUALIFY row_number() OVER (PARTITION BY item_id ORDER BY fetched_ts DESC, score DESC, n_comments DESC,
                             title DESC, url DESC, author DESC) = 1
)
SELECT item_id, url, CASE WHEN url = '' THEN {_ITEM} || item_id ELSE url END AS effective_url, url = '' AS is_permalink
FROM cur"""

# Requests of all three origins, looked up and decided together.
REQUESTS_CTE = f"""
passed_top AS (
  SELECT l.feed_id, l.snapshot_ts, l.item_id
  FROM looked l JOIN gate g USING (feed_id, hour_start, snapshot_ts)
  WHERE l.pos = 1 AND g.n_failed = 0
),
manual AS (
  SELECT 'manual:' || channel_id || ':' || message_id AS request_id, ts,
         TRY_CAST(nullif(regexp_extract(content, {_PATTERN}, 1), '') AS BIGINT) AS item_id
  FROM chat_messages WHERE author_id <> {_CURATOR}
),
reactions AS (SELECT DISTINCT * FROM chat_reactions),
overrides AS (
  SELECT 'override:' || r.reaction_id AS request_id, r.ts,
         TRY_CAST(nullif(regexp_extract(m.embeds[1].footer.text, {_PATTERN}, 1), '') AS BIGINT) AS item_id
  FROM reactions r JOIN chat_messages m ON m.channel_id = r.channel_id AND m.message_id = r.message_id
  WHERE r.user_id <> {_CURATOR} AND r.emoji = chr(9197) || chr(65039)
    AND coalesce(contains(m.embeds[1].title, 'dupe(s) found for'), false)
),
requests AS (
  SELECT 'scheduled:' || feed_id || ':' || strftime(snapshot_ts, '%Y-%m-%d %H:%M:%S.%f') AS request_id,
         'scheduled' AS origin, snapshot_ts AS ts, item_id, false AS skip_dupes FROM passed_top
  UNION ALL SELECT request_id, 'manual', ts, item_id, false FROM manual WHERE item_id IS NOT NULL
  UNION ALL SELECT request_id, 'override', ts, item_id, true FROM overrides WHERE item_id IS NOT NULL
),
req_looked AS (
  SELECT r.*, v.fetched_ts, v.title AS full_title,
         CASE WHEN v.url = '' THEN {_ITEM} || r.item_id ELSE v.url END AS url
  FROM requests r ASOF LEFT JOIN version_pick v ON r.item_id = v.item_id AND r.ts >= v.fetched_ts
),
ledger AS (SELECT url, count(*) AS n FROM posted_links WHERE url IS NOT NULL GROUP BY url),
req_ranked AS (
  SELECT r.*, coalesce(ledger.n, 0) AS ledger_n,
         row_number() OVER w AS url_rank,
         first_value(r.skip_dupes) OVER w AS first_forced,
         coalesce(sum(CASE WHEN r.skip_dupes THEN 1 ELSE 0 END) OVER (
           PARTITION BY r.url ORDER BY r.ts, r.request_id ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0)
           AS forced_before
  FROM req_looked r LEFT JOIN ledger USING (url)
  WHERE r.fetched_ts IS NOT NULL
  WINDOW w AS (PARTITION BY r.url ORDER BY r.ts, r.request_id)
),
req_decided AS (
  SELECT request_id, origin, ts, item_id, skip_dupes, url, full_title,
    CASE WHEN skip_dupes OR (url_rank = 1 AND ledger_n = 0) THEN 'posted' ELSE 'duplicate' END AS outcome,
    ledger_n AS ledger_matches,
    forced_before + CASE WHEN url_rank > 1 AND NOT first_forced AND ledger_n = 0 THEN 1 ELSE 0 END AS earlier_posts
  FROM req_ranked
  UNION ALL
  SELECT request_id, origin, ts, item_id, skip_dupes, NULL, NULL, 'error', NULL, NULL
  FROM req_looked WHERE fetched_ts IS NULL
)"""

PUBLISH_ALL_ORIGINS = f"""WITH {SNAPSHOT_CTE}, {STORY_CTE}, {SAMPLE_CTE}, {REQUESTS_CTE}
SELECT request_id, origin, ts, item_id, skip_dupes, outcome, url,
  CASE WHEN full_title IS NULL THEN NULL WHEN octet_length(encode(full_title)) <= 80 THEN full_title
       ELSE left(full_title, CAST(len(list_filter(range(1, 81),
            lambda i: octet_length(encode(left(full_title, i))) <= 80)) AS BIGINT)) END AS title,
  CASE WHEN outcome = 'posted' THEN CAST(('0x' || substr(md5(request_id), 1, 15)) AS BIGINT) END AS post_id,
  CASE WHEN outcome = 'duplicate' THEN ledger_matches + earlier_posts END AS n_matches
FROM req_decided"""

OUTCOME_ROUTING = f"""WITH {SNAPSHOT_CTE}, {STORY_CTE}, {SAMPLE_CTE}, {REQUESTS_CTE}
SELECT request_id, ts, skip_dupes, url, outcome, ledger_matches, earlier_posts FROM req_decided"""

REQUEST_UNION = f"""WITH {SNAPSHOT_CTE}, {STORY_CTE}, {SAMPLE_CTE}, {REQUESTS_CTE}
SELECT request_id, origin, ts, item_id, skip_dupes FROM requests"""

# Positions 1..30 of every decoded ranking, not only the hourly samples.
FRONT_PAGE_CTE = """
front_all AS (
  SELECT feed_id, snapshot_ts, CAST(pos AS INTEGER) AS pos, ids[pos] AS item_id
  FROM (SELECT *, generate_subscripts(ids, 1) AS pos FROM snap_ids WHERE valid)
  WHERE pos <= 30
)"""

FRONT_PAGE = f"""WITH {SNAPSHOT_CTE}, {FRONT_PAGE_CTE}
SELECT * FROM front_all"""

FRONT_PAGE_HISTORY = f"""WITH {SNAPSHOT_CTE}, {FRONT_PAGE_CTE}
SELECT feed_id, item_id, count(DISTINCT snapshot_ts) AS n_snapshots,
       min(snapshot_ts) AS first_seen_ts, max(snapshot_ts) AS last_seen_ts,
       CAST(min(pos) AS INTEGER) AS best_pos,
       count(DISTINCT snapshot_ts) FILTER (WHERE pos = 1) AS n_top
FROM front_all GROUP BY feed_id, item_id"""

STORY_PERMALINKS = f"""WITH {STORY_CTE},
cur AS (
  SELECT * FROM versions
  QUALIFY row_number() OVER (PARTITION BY item_id ORDER BY fetched_ts DESC, score DESC, n_comments DESC,
                             title DESC, url DESC, author DESC) = 1
)
SELECT item_id, author, {_ITEM} || item_id AS item_link,
       'https://news.feedsite.example/user?id=' || author AS author_link
FROM cur"""

TOP_REQUESTED_URLS = f"""WITH {SNAPSHOT_CTE}, {STORY_CTE}, {SAMPLE_CTE}, {REQUESTS_CTE},
per_url AS (
  SELECT url, count(*) AS n_requests,
         count(*) FILTER (WHERE outcome = 'posted') AS n_posted,
         count(*) FILTER (WHERE outcome = 'duplicate') AS n_duplicate,
         count(DISTINCT item_id) AS n_items
  FROM req_decided WHERE outcome <> 'error' GROUP BY url
),
ledger_all AS (SELECT url, count(*) AS n FROM posted_links GROUP BY url)
SELECT CAST(row_number() OVER (ORDER BY n_requests DESC, url) AS INTEGER) AS rank,
       p.url, n_requests, n_posted, n_duplicate, n_items, coalesce(l.n, 0) AS ledger_posts
FROM per_url p LEFT JOIN ledger_all l USING (url)
ORDER BY n_requests DESC, p.url
LIMIT 20"""

# Current stories: the latest version of each item, ties as in story_current.
CURRENT_CTE = """
cur AS (
  SELECT * FROM versions
  QUALIFY row_number() OVER (PARTITION BY item_id ORDER BY fetched_ts DESC, score DESC, n_comments DESC,
                             title DESC, url DESC, author DESC) = 1
)"""

STORY_TITLE_EDITS = f"""WITH {STORY_CTE},
seq AS (
  SELECT item_id, fetched_ts, title,
         lag(title) OVER (PARTITION BY item_id ORDER BY fetched_ts, score, n_comments, title, url, author,
                          created_s, kids, type) AS old_title
  FROM versions
)
SELECT item_id, fetched_ts, old_title, title AS new_title FROM seq
WHERE old_title IS NOT NULL AND old_title <> title"""

URL_SHARED_STORIES = f"""WITH {STORY_CTE}, {CURRENT_CTE},
eff AS (SELECT item_id, CASE WHEN url = '' THEN {_ITEM} || item_id ELSE url END AS effective_url FROM cur)
SELECT effective_url, count(*) AS n_items, list_sort(list(item_id)) AS item_ids
FROM eff GROUP BY effective_url HAVING count(*) >= 2"""

STORY_SCORE_AT_AGES = f"""WITH {STORY_CTE}, {CURRENT_CTE},
points AS (
  SELECT c.item_id, c.created_s, h, make_timestamp((c.created_s + 3600 * h) * 1000000) AS at
  FROM cur c, (VALUES (1), (6), (24)) AS ages(h)
  WHERE c.created_s > 0
),
seen AS (
  SELECT p.item_id, p.created_s, p.h, v.score, v.n_comments
  FROM points p ASOF LEFT JOIN version_pick v ON p.item_id = v.item_id AND p.at >= v.fetched_ts
)
SELECT item_id, created_s,
  max(score) FILTER (WHERE h = 1) AS score_h1, max(n_comments) FILTER (WHERE h = 1) AS comments_h1,
  max(score) FILTER (WHERE h = 6) AS score_h6, max(n_comments) FILTER (WHERE h = 6) AS comments_h6,
  max(score) FILTER (WHERE h = 24) AS score_h24, max(n_comments) FILTER (WHERE h = 24) AS comments_h24
FROM seen GROUP BY item_id, created_s"""

SNAPSHOT_RANK_CHANGES = f"""WITH {SNAPSHOT_CTE},
fronts AS (
  SELECT feed_id, snapshot_ts, list_distinct(ids[1:30]) AS front_set, ids[1] AS top
  FROM snap_ids WHERE valid AND len(ids) > 0
),
seq AS (
  SELECT *, lag(snapshot_ts) OVER w AS prev_ts, lag(front_set) OVER w AS prev_set, lag(top) OVER w AS prev_top
  FROM fronts WINDOW w AS (PARTITION BY feed_id ORDER BY snapshot_ts)
)
SELECT feed_id, snapshot_ts, prev_ts,
  CAST(len(list_filter(front_set, lambda x: NOT list_contains(prev_set, x))) AS BIGINT) AS n_entered,
  CAST(len(list_filter(prev_set, lambda x: NOT list_contains(front_set, x))) AS BIGINT) AS n_left,
  CAST(len(list_filter(front_set, lambda x: list_contains(prev_set, x))) AS BIGINT) AS n_kept,
  top IS DISTINCT FROM prev_top AS top_changed
FROM seq WHERE prev_ts IS NOT NULL"""

# The story table at the default audit instant, 2026-03-16 00:00:00 UTC.
STORIES_AS_OF = f"""WITH {STORY_CTE}
SELECT item_id, fetched_ts, author, created_s, n_comments, kids, score, title, url, type
FROM versions WHERE fetched_ts <= TIMESTAMP '2026-03-16 00:00:00'
QUALIFY row_number() OVER (PARTITION BY item_id ORDER BY fetched_ts DESC, score DESC, n_comments DESC,
                           title DESC, url DESC, author DESC) = 1"""

CHAT_REACTION_INGEST = f"""
WITH reactions AS (SELECT DISTINCT * FROM chat_reactions),
targets AS (SELECT DISTINCT channel_id, message_id FROM chat_messages)
SELECT r.reaction_id, r.channel_id, r.message_id, r.user_id, r.ts,
       r.user_id = {_CURATOR} AS is_own, r.emoji = chr(9197) || chr(65039) AS is_skip,
       t.message_id IS NOT NULL AS target_found
FROM reactions r LEFT JOIN targets t ON t.channel_id = r.channel_id AND t.message_id = r.message_id"""

QUERIES = {
    "publish_all_origins": PUBLISH_ALL_ORIGINS,
    "outcome_routing": OUTCOME_ROUTING,
    "request_union": REQUEST_UNION,
    "hourly_snapshot_sample": HOURLY_SNAPSHOT_SAMPLE,
    "snapshot_ingest": SNAPSHOT_INGEST,
    "story_ingest": STORY_INGEST,
    "story_current": STORY_CURRENT,
    "story_lookup": STORY_LOOKUP,
    "snapshot_gate": SNAPSHOT_GATE,
    "scheduled_curation": SCHEDULED_CURATION,
    "chat_message_ingest": CHAT_MESSAGE_INGEST,
    "manual_requests": MANUAL_REQUESTS,
    "override_requests": OVERRIDE_REQUESTS,
    "rising_edges": RISING_EDGES,
    "poll_ingest": POLL_INGEST,
    "ledger_url_collisions": LEDGER_URL_COLLISIONS,
    "extract_item_refs": EXTRACT_ITEM_REFS,
    "relative_age": RELATIVE_AGE,
    "fit_titles": FIT_TITLES,
    "effective_urls": EFFECTIVE_URLS,
    "front_page": FRONT_PAGE,
    "front_page_history": FRONT_PAGE_HISTORY,
    "story_permalinks": STORY_PERMALINKS,
    "top_requested_urls": TOP_REQUESTED_URLS,
    "story_title_edits": STORY_TITLE_EDITS,
    "url_shared_stories": URL_SHARED_STORIES,
    "story_score_at_ages": STORY_SCORE_AT_AGES,
    "snapshot_rank_changes": SNAPSHOT_RANK_CHANGES,
    "stories_as_of": STORIES_AS_OF,
    "chat_reaction_ingest": CHAT_REACTION_INGEST,
}

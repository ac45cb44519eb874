"""Plain SQL statements of what the jobs compute, for checking them with another engine.

Each statement reads the landed tables registered as views under their own
names (``game_messages``, ``players``, ``offset_commits``, ``store_items``)
and is written in DuckDB's dialect, independently of the Spark code: JSON is
read with DuckDB's JSON functions, so a statement and its job agree only if
both follow the same rules.  Timestamps are UTC.
"""

# Decoding, validation and purchase extraction shared by the statements below.
_DECODE = r"""
msg AS (
    SELECT kafka_partition, kafka_offset, timezone('UTC', kafka_ts) AS kafka_ts, topic, value,
           coalesce(CASE WHEN json_valid(value) THEN json_type(value) END = 'OBJECT', false) AS decodable
    FROM game_messages
),
txt AS (
    SELECT kafka_partition, kafka_offset, kafka_ts, value,
           json_extract_string(value, '$.event_timestamp') AS ts_text,
           json_extract_string(value, '$.user_id') AS user_id,
           json_extract_string(value, '$.username') AS username,
           json_extract_string(value, '$.session_id') AS session_id,
           json_extract_string(value, '$.platform') AS platform,
           json_extract_string(value, '$.country') AS country,
           json_extract_string(value, '$.game_version') AS game_version,
           json_extract_string(value, '$.level') AS level_text,
           json_extract_string(value, '$.event_name') AS event_name,
           json_extract_string(value, '$.device_model') AS device_model,
           json_extract_string(value, '$.event_params') AS event_params
    FROM msg WHERE decodable
),
dec AS (
    SELECT *,
           CASE WHEN regexp_full_match(ts_text, '\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}(\.\d{1,9})?')
                THEN TRY_CAST(ts_text AS TIMESTAMP) END AS event_timestamp,
           CASE WHEN regexp_full_match(trim(level_text), '[+-]?\d+')
                THEN TRY_CAST(trim(level_text) AS INTEGER) END AS level
    FROM txt
),
valid AS (
    SELECT * FROM dec
    WHERE user_id <> '' AND event_name <> '' AND platform <> ''
      AND event_timestamp > TIMESTAMP '2020-01-01 00:00:00'
),
pur_raw AS (
    SELECT *, CASE WHEN json_valid(event_params) THEN event_params END AS ep
    FROM dec
    WHERE event_name = 'purchase' AND user_id <> '' AND platform <> ''
      AND event_timestamp > TIMESTAMP '2020-01-01 00:00:00'
),
pur_txt AS (
    SELECT *,
           json_extract_string(ep, '$.value') AS revenue_usd,
           CASE WHEN json_type(ep, '$.item_id') IN ('VARCHAR', 'BIGINT', 'UBIGINT', 'DOUBLE', 'BOOLEAN')
                THEN json_extract_string(ep, '$.item_id') END AS item_id,
           CASE WHEN json_type(ep, '$.currency') = 'VARCHAR'
                THEN json_extract_string(ep, '$.currency') END AS currency,
           TRY_CAST(json_extract_string(ep, '$.value') AS DOUBLE) AS d
    FROM pur_raw
    WHERE json_type(ep, '$.value') IN ('VARCHAR', 'BIGINT', 'UBIGINT', 'DOUBLE', 'BOOLEAN')
),
pur AS (
    SELECT *,
           coalesce(
               CASE WHEN d IS NULL THEN 0::DECIMAL(18,4)
                    WHEN isnan(d) OR isinf(d) OR abs(d * 10000) >= 9.2e18 THEN 0::DECIMAL(18,4)
                    ELSE TRY_CAST(CAST(trunc(d * 10000) AS BIGINT) * 0.0001::DECIMAL(5,4) AS DECIMAL(18,4))
               END, 0::DECIMAL(18,4)) AS amount
    FROM pur_txt
),
rej AS (
    SELECT *,
           CASE WHEN coalesce(user_id, '') = '' THEN 'missing_user_id'
                WHEN coalesce(event_name, '') = '' THEN 'missing_event_name'
                WHEN coalesce(platform, '') = '' THEN 'missing_platform'
                ELSE 'invalid_timestamp' END AS error_reason
    FROM dec
    WHERE coalesce(user_id, '') = '' OR coalesce(event_name, '') = '' OR coalesce(platform, '') = ''
       OR event_timestamp <= TIMESTAMP '2020-01-01 00:00:00'
),
metric_rows AS (
    SELECT * FROM dec
    WHERE user_id <> '' AND platform <> '' AND event_timestamp > TIMESTAMP '2020-01-01 00:00:00'
)
"""


def _with(body: str) -> str:
    return "WITH " + _DECODE.strip() + "\n" + body.strip() + "\n"


def _with_stored_text(body: str) -> str:
    """As ``_with``, but the decodable messages' fields are computed once and kept.

    For statements that read the decoded rows along several paths: the
    optimizer could otherwise apply JSON functions to a malformed message
    before the decodability filter removes it.
    """
    return _with(body).replace("txt AS (", "txt AS MATERIALIZED (", 1)


DECODED_EVENTS = _with("""
SELECT kafka_partition, kafka_offset, event_timestamp, user_id, username, session_id, platform,
       country, game_version, level, event_name, device_model, event_params
FROM dec
""")

VALID_EVENTS = _with("""
SELECT strftime(event_timestamp, '%Y-%m-%d %H:%M:%S') AS event_timestamp, event_name, user_id,
       session_id, platform, country, game_version, level, event_params
FROM valid
""")

PURCHASE_EVENTS = _with("""
SELECT strftime(event_timestamp, '%Y-%m-%d %H:%M:%S') AS event_timestamp, user_id, username,
       country, platform, revenue_usd, item_id
FROM pur
""")

DEAD_LETTER_REASONS = _with("""
SELECT '{"user_id":"' || coalesce(user_id, '') || '","event_name":"' || coalesce(event_name, '')
       || '","platform":"' || coalesce(platform, '') || '"}' AS raw_payload,
       error_reason, CAST(-1 AS BIGINT) AS kafka_offset, CAST(-1 AS INTEGER) AS kafka_partition
FROM rej
""")

# Dead letters keeping the message text and its real position.
DEAD_LETTER_SOURCES = _with("""
SELECT value AS raw_payload, error_reason, kafka_offset, kafka_partition
FROM rej
""")

# Dead letters that also take events whose time does not parse.
DEAD_LETTER_REASONS_WITH_NULL_TIME = _with("""
SELECT '{"user_id":"' || coalesce(user_id, '') || '","event_name":"' || coalesce(event_name, '')
       || '","platform":"' || coalesce(platform, '') || '"}' AS raw_payload,
       CASE WHEN coalesce(user_id, '') = '' THEN 'missing_user_id'
            WHEN coalesce(event_name, '') = '' THEN 'missing_event_name'
            WHEN coalesce(platform, '') = '' THEN 'missing_platform'
            ELSE 'invalid_timestamp' END AS error_reason,
       CAST(-1 AS BIGINT) AS kafka_offset, CAST(-1 AS INTEGER) AS kafka_partition
FROM dec
WHERE coalesce(user_id, '') = '' OR coalesce(event_name, '') = '' OR coalesce(platform, '') = ''
   OR event_timestamp <= TIMESTAMP '2020-01-01 00:00:00' OR event_timestamp IS NULL
""")

# Purchases as read back from their topic: NULL text as '', with the amount as a number.
PURCHASES_INGESTED = _with("""
SELECT date_trunc('second', event_timestamp) AS event_timestamp, user_id, coalesce(username, '') AS username,
       coalesce(country, '') AS country, platform, revenue_usd, coalesce(item_id, '') AS item_id, amount
FROM pur
""")

# Window metrics as read back from their topic: a NULL and a '' group stay two rows.
METRICS_INGESTED = _with("""
SELECT time_bucket(INTERVAL 1 MINUTE, event_timestamp) AS window_start,
       time_bucket(INTERVAL 1 MINUTE, event_timestamp) + INTERVAL 1 MINUTE AS window_end,
       coalesce(any_value(event_name), '') AS event_name, platform, coalesce(any_value(country), '') AS country,
       count(*) AS event_count, count(DISTINCT user_id) AS unique_users,
       count(DISTINCT session_id) AS unique_sessions
FROM metric_rows m
GROUP BY time_bucket(INTERVAL 1 MINUTE, event_timestamp), m.event_name, platform, m.country
""")

# Dead-letter jobs, compared on every column but the receipt time (the wall clock).
REJECTS_BY_QUERY = {
    "dead_letter_events": DEAD_LETTER_REASONS,
    "dead_letter_topic_ingest": DEAD_LETTER_REASONS,
    "stream_dead_letters": DEAD_LETTER_REASONS,
    "rejects_with_source": DEAD_LETTER_SOURCES,
    "rejects_null_timestamp": DEAD_LETTER_REASONS_WITH_NULL_TIME,
}

DEAD_LETTER_BREAKDOWN = _with("""
SELECT error_reason, count(*) AS cnt FROM rej GROUP BY error_reason
""")

RAW_EVENTS_ROWS = _with("""
SELECT date_trunc('second', event_timestamp) AS event_timestamp,
       CAST(event_timestamp AS DATE) AS event_date,
       coalesce(event_name, '') AS event_name, coalesce(user_id, '') AS user_id, '' AS username,
       coalesce(session_id, '') AS session_id, coalesce(platform, '') AS platform,
       coalesce(country, '') AS country, coalesce(game_version, '') AS game_version,
       CAST(((coalesce(level, 0) % 65536) + 65536) % 65536 AS INTEGER) AS level,
       '' AS device_model, coalesce(event_params, '') AS event_params
FROM valid
""")

SESSION_METRICS_PER_MINUTE = _with("""
SELECT time_bucket(INTERVAL 1 MINUTE, event_timestamp) AS window_start,
       time_bucket(INTERVAL 1 MINUTE, event_timestamp) + INTERVAL 1 MINUTE AS window_end,
       event_name, platform, country,
       count(*) AS event_count, count(DISTINCT user_id) AS unique_users,
       count(DISTINCT session_id) AS unique_sessions
FROM metric_rows
GROUP BY ALL
""")

_STORED_METRICS = """
, m AS (
    SELECT time_bucket(INTERVAL 1 MINUTE, event_timestamp) AS window_start,
           coalesce(event_name, '') AS event_name, coalesce(platform, '') AS platform,
           coalesce(country, '') AS country,
           count(*) AS event_count, count(DISTINCT user_id) AS unique_users,
           count(DISTINCT session_id) AS unique_sessions
    FROM metric_rows
    GROUP BY time_bucket(INTERVAL 1 MINUTE, event_timestamp), event_name, platform, country
),
stored AS (
    SELECT window_start, window_start + INTERVAL 1 MINUTE AS window_end, event_name, platform, country,
           max(struct_pack(event_count := event_count, unique_users := unique_users,
                           unique_sessions := unique_sessions)) AS r
    FROM m GROUP BY ALL
),
session_metrics AS (
    SELECT window_start, window_end, event_name, platform, country,
           r.event_count AS event_count, r.unique_users AS unique_users, r.unique_sessions AS unique_sessions
    FROM stored
)
"""

SESSION_METRICS_STORED = _with(_STORED_METRICS + "SELECT * FROM session_metrics")

PLATFORM_ACTIVITY = _with(_STORED_METRICS + """
SELECT window_start, platform, sum(event_count)::BIGINT AS events, sum(unique_users)::BIGINT AS users
FROM session_metrics GROUP BY window_start, platform
""")

LATEST_PLATFORM_ACTIVITY = _with(_STORED_METRICS + """
SELECT window_start, platform, sum(event_count)::BIGINT AS events, sum(unique_users)::BIGINT AS users
FROM session_metrics GROUP BY window_start, platform
ORDER BY window_start DESC, platform ASC LIMIT 20
""")

_STORED_REVENUE = """
, player_revenue AS (
    SELECT coalesce(user_id, '') AS user_id, max(coalesce(username, '')) AS username,
           coalesce(country, '') AS country, coalesce(platform, '') AS platform,
           CAST(sum(amount) AS DECIMAL(18,4)) AS total_revenue_usd, count(*)::BIGINT AS purchase_count
    FROM pur
    GROUP BY coalesce(country, ''), coalesce(user_id, ''), coalesce(platform, '')
)
"""

PLAYER_REVENUE_STORED = _with(_STORED_REVENUE + "SELECT * FROM player_revenue")

REVENUE_PER_PLAYER = _with(_STORED_REVENUE + """
SELECT user_id, username, CAST(sum(total_revenue_usd) AS DECIMAL(18,4)) AS revenue,
       sum(purchase_count)::BIGINT AS purchases
FROM player_revenue GROUP BY user_id, username
""")

TOP_PLAYERS = _with(_STORED_REVENUE + """
SELECT user_id, username, CAST(sum(total_revenue_usd) AS DECIMAL(18,4)) AS revenue,
       sum(purchase_count)::BIGINT AS purchases
FROM player_revenue GROUP BY user_id, username
ORDER BY revenue DESC, user_id ASC, username ASC LIMIT 10
""")

NULL_TIMESTAMP_EVENTS = _with("""
SELECT kafka_partition, kafka_offset, user_id, event_name, platform, ts_text
FROM dec
WHERE user_id <> '' AND event_name <> '' AND platform <> '' AND event_timestamp IS NULL
""")

MESSAGE_OUTCOMES = _with("""
, classified AS (
    SELECT 'skipped' AS outcome FROM msg WHERE NOT decodable
    UNION ALL
    SELECT CASE WHEN user_id <> '' AND event_name <> '' AND platform <> ''
                     AND event_timestamp > TIMESTAMP '2020-01-01 00:00:00' THEN 'valid'
                WHEN coalesce(user_id, '') = '' OR coalesce(event_name, '') = ''
                     OR coalesce(platform, '') = ''
                     OR event_timestamp <= TIMESTAMP '2020-01-01 00:00:00' THEN 'rejected'
                ELSE 'no_output' END AS outcome
    FROM dec
),
outcomes(outcome) AS (VALUES ('skipped'), ('valid'), ('rejected'), ('no_output'))
SELECT o.outcome, coalesce(c.messages, 0)::BIGINT AS messages
FROM outcomes o LEFT JOIN (SELECT outcome, count(*) AS messages FROM classified GROUP BY outcome) c
  ON o.outcome = c.outcome
""")

DAILY_ACTIVE_USERS = _with("""
SELECT CAST(event_timestamp AS DATE) AS day, platform, country,
       count(DISTINCT user_id) AS active_users, count(*) AS events
FROM valid GROUP BY ALL
""")

HOURLY_METRICS = _with("""
SELECT date_trunc('hour', event_timestamp) AS hour, event_name, platform,
       count(*) AS events, count(DISTINCT user_id) AS users, count(DISTINCT session_id) AS sessions
FROM metric_rows GROUP BY ALL
""")

REVENUE_BY_DAY_COUNTRY = _with("""
SELECT CAST(event_timestamp AS DATE) AS day, coalesce(country, '') AS country,
       CAST(sum(amount) AS DECIMAL(18,4)) AS revenue, count(*) AS purchases,
       count(DISTINCT user_id) AS payers
FROM pur GROUP BY ALL
""")

REVENUE_BY_ITEM = _with("""
SELECT p.item_id, s.item_type, p.revenue, p.purchases, p.buyers
FROM (SELECT item_id, CAST(sum(amount) AS DECIMAL(18,4)) AS revenue, count(*) AS purchases,
             count(DISTINCT user_id) AS buyers
      FROM pur GROUP BY item_id) p
LEFT JOIN store_items s ON s.item_id = p.item_id
""")

DAILY_MONETIZATION = _with("""
, a AS (SELECT CAST(event_timestamp AS DATE) AS day, count(DISTINCT user_id) AS dau FROM valid GROUP BY ALL),
  b AS (SELECT CAST(event_timestamp AS DATE) AS day, count(DISTINCT user_id) AS payers,
               sum(amount) AS revenue FROM pur GROUP BY ALL)
SELECT a.day, a.dau, coalesce(b.payers, 0) AS payers,
       CAST(coalesce(b.revenue, 0) AS DECIMAL(18,4)) AS revenue,
       CAST(coalesce(b.revenue, 0) AS DOUBLE) / a.dau AS arpdau,
       CASE WHEN coalesce(b.payers, 0) > 0 THEN CAST(b.revenue AS DOUBLE) / b.payers END AS arppu,
       CAST(coalesce(b.payers, 0) AS DOUBLE) / a.dau AS payer_share
FROM a LEFT JOIN b ON a.day = b.day
""")

LEVEL_FUNNEL = _with("""
, lv AS (
    SELECT user_id, event_name,
           CASE WHEN json_type(ep, '$.level_number') IN ('BIGINT', 'UBIGINT')
                THEN TRY_CAST(json_extract_string(ep, '$.level_number') AS INTEGER) END AS level_number,
           CASE WHEN json_type(ep, '$.difficulty') = 'VARCHAR'
                THEN json_extract_string(ep, '$.difficulty') END AS difficulty
    FROM (SELECT *, CASE WHEN json_valid(event_params) THEN event_params END AS ep FROM valid
          WHERE event_name IN ('level_start', 'level_complete', 'level_fail'))
)
SELECT level_number, difficulty,
       count(*) FILTER (WHERE event_name = 'level_start') AS starts,
       count(*) FILTER (WHERE event_name = 'level_complete') AS completes,
       count(*) FILTER (WHERE event_name = 'level_fail') AS fails,
       count(DISTINCT user_id) FILTER (WHERE event_name = 'level_start') AS starters,
       CASE WHEN count(*) FILTER (WHERE event_name = 'level_start') > 0
            THEN CAST(count(*) FILTER (WHERE event_name = 'level_complete') AS DOUBLE)
                 / count(*) FILTER (WHERE event_name = 'level_start') END AS completion_rate
FROM lv WHERE level_number IS NOT NULL GROUP BY ALL
""")

SESSION_SUMMARY = _with("""
SELECT session_id, count(DISTINCT user_id) AS users, min(user_id) AS user_id,
       min(event_timestamp) AS first_event, max(event_timestamp) AS last_event,
       (epoch_us(max(event_timestamp)) - epoch_us(min(event_timestamp))) / 1e6 AS duration_seconds,
       count(*) AS events, count(*) FILTER (WHERE event_name = 'purchase') AS purchases
FROM valid WHERE session_id <> '' GROUP BY session_id
""")

INACTIVITY_SESSIONS = _with("""
, g AS (
    SELECT user_id, event_timestamp, event_name,
           CASE WHEN lag(event_timestamp) OVER w IS NULL
                  OR epoch_us(event_timestamp) - epoch_us(lag(event_timestamp) OVER w) > 1800000000
                THEN 1 ELSE 0 END AS new_session
    FROM valid WINDOW w AS (PARTITION BY user_id ORDER BY event_timestamp)
),
s AS (
    SELECT *, sum(new_session) OVER (PARTITION BY user_id ORDER BY event_timestamp
                                     ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS sid
    FROM g
)
SELECT user_id, min(event_timestamp) AS session_start, max(event_timestamp) AS session_end,
       count(*) AS events, count(DISTINCT event_name) AS distinct_event_names
FROM s GROUP BY user_id, sid
""")

FIRST_PURCHASES = _with("""
, fs AS (SELECT user_id, min(event_timestamp) AS first_seen FROM valid GROUP BY user_id),
  fp AS (SELECT user_id, min(event_timestamp) AS first_purchase_at, count(*) AS purchases
         FROM pur GROUP BY user_id),
  fi AS (SELECT p.user_id, min(p.item_id) AS first_item_id
         FROM pur p JOIN fp ON p.user_id = fp.user_id AND p.event_timestamp = fp.first_purchase_at
         GROUP BY p.user_id)
SELECT fp.user_id, fs.first_seen, fp.first_purchase_at, fi.first_item_id,
       CAST(datediff('day', CAST(fs.first_seen AS DATE), CAST(fp.first_purchase_at AS DATE)) AS INTEGER)
           AS days_to_convert,
       fp.purchases
FROM fp JOIN fs ON fs.user_id = fp.user_id JOIN fi ON fi.user_id = fp.user_id
""")

RUNNING_REVENUE = _with("""
SELECT user_id,
       row_number() OVER w AS purchase_number,
       event_timestamp, kafka_partition, kafka_offset, amount,
       CAST(sum(amount) OVER (w ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS DECIMAL(18,4))
           AS running_revenue
FROM pur
WINDOW w AS (PARTITION BY user_id ORDER BY event_timestamp, kafka_partition, kafka_offset)
""")

RETENTION_COHORTS = _with("""
, act AS (SELECT DISTINCT user_id, CAST(event_timestamp AS DATE) AS day FROM valid),
  coh AS (SELECT user_id, min(day) AS cohort_day FROM act GROUP BY user_id),
  size AS (SELECT cohort_day, count(*) AS cohort_size FROM coh GROUP BY cohort_day)
SELECT c.cohort_day, CAST(datediff('day', c.cohort_day, a.day) AS INTEGER) AS day_n,
       s.cohort_size, count(*) AS retained, CAST(count(*) AS DOUBLE) / s.cohort_size AS retention
FROM act a JOIN coh c ON a.user_id = c.user_id JOIN size s ON s.cohort_day = c.cohort_day
GROUP BY c.cohort_day, day_n, s.cohort_size
""")

VERSION_ADOPTION = _with("""
, v AS (SELECT CAST(event_timestamp AS DATE) AS day, game_version, count(DISTINCT user_id) AS users
        FROM valid GROUP BY ALL),
  d AS (SELECT CAST(event_timestamp AS DATE) AS day, count(DISTINCT user_id) AS n FROM valid GROUP BY ALL)
SELECT v.day, v.game_version, v.users, CAST(v.users AS DOUBLE) / d.n AS share
FROM v JOIN d ON v.day = d.day
""")

AD_IMPRESSIONS = _with("""
, ads AS (
    SELECT CAST(event_timestamp AS DATE) AS day, user_id,
           CASE WHEN json_type(ep, '$.ad_network') = 'VARCHAR' THEN json_extract_string(ep, '$.ad_network') END
               AS ad_network,
           CASE WHEN json_type(ep, '$.placement') = 'VARCHAR' THEN json_extract_string(ep, '$.placement') END
               AS placement
    FROM (SELECT *, CASE WHEN json_valid(event_params) THEN event_params END AS ep FROM valid
          WHERE event_name = 'ad_impression')
)
SELECT day, ad_network, placement, count(*) AS impressions, count(DISTINCT user_id) AS viewers
FROM ads GROUP BY ALL
""")

EVENT_MIX = _with("""
SELECT platform, event_name, count(*) AS events,
       CAST(count(*) AS DOUBLE) / sum(count(*)) OVER (PARTITION BY platform) AS share
FROM valid GROUP BY platform, event_name
""")

TOP_USERS_BY_EVENTS = _with("""
SELECT CAST(row_number() OVER (ORDER BY count(*) DESC, user_id) AS INTEGER) AS rank, user_id,
       count(*) AS events, CAST(count(*) AS DOUBLE) / (SELECT count(*) FROM valid) AS share
FROM valid GROUP BY user_id ORDER BY events DESC, user_id LIMIT 20
""")

PLAYER_ACTIVITY = _with("""
, a AS (SELECT user_id, min(event_timestamp) AS first_seen, max(event_timestamp) AS last_seen,
               count(DISTINCT CAST(event_timestamp AS DATE)) AS active_days, count(*) AS events,
               count(DISTINCT session_id) FILTER (WHERE session_id <> '') AS sessions
        FROM valid GROUP BY user_id),
  p AS (SELECT user_id, count(*) AS purchases, sum(amount) AS revenue FROM pur GROUP BY user_id)
SELECT a.user_id, a.first_seen, a.last_seen, a.active_days, a.events, a.sessions,
       coalesce(p.purchases, 0) AS purchases, CAST(coalesce(p.revenue, 0) AS DECIMAL(18,4)) AS revenue
FROM a LEFT JOIN p ON a.user_id = p.user_id
""")

CURRENCY_MIX = _with("""
SELECT currency, count(*) AS purchases, CAST(sum(amount) AS DECIMAL(18,4)) AS revenue,
       count(DISTINCT user_id) AS payers
FROM pur GROUP BY currency
""")

# Purchases credited to the latest earlier impression of the same player.
REVENUE_BY_LAST_AD = _with("""
, shown AS MATERIALIZED (
    SELECT user_id, event_timestamp, kafka_partition, kafka_offset, true AS after_ad,
           CASE WHEN json_type(ep, '$.ad_network') = 'VARCHAR' THEN json_extract_string(ep, '$.ad_network') END AS ad_network,
           CASE WHEN json_type(ep, '$.placement') = 'VARCHAR' THEN json_extract_string(ep, '$.placement') END AS placement
    FROM (SELECT *, CASE WHEN json_valid(event_params) THEN event_params END AS ep FROM valid WHERE event_name = 'ad_impression')
),
bought AS MATERIALIZED (SELECT row_number() OVER () AS id, user_id, event_timestamp, amount FROM pur),
credited AS (
    SELECT b.id, any_value(b.user_id) AS user_id, any_value(b.amount) AS amount,
           arg_max(s, (s.event_timestamp, s.kafka_partition, s.kafka_offset)) AS s
    FROM bought b LEFT JOIN shown s ON b.user_id = s.user_id AND s.event_timestamp <= b.event_timestamp
    GROUP BY b.id
)
SELECT coalesce(s.after_ad, false) AS after_ad, s.ad_network AS ad_network, s.placement AS placement,
       count(*) AS purchases, count(DISTINCT user_id) AS payers, CAST(sum(amount) AS DECIMAL(28,4)) AS revenue
FROM credited GROUP BY 1, 2, 3
""")

# The next event of the same player within half an hour.
EVENT_TRANSITIONS = _with_stored_text("""
, ev AS (
    SELECT DISTINCT kafka_partition, kafka_offset, user_id, event_timestamp, event_name FROM valid
),
n AS (
    SELECT *, lead(event_timestamp) OVER w AS next_at, lead(event_name) OVER w AS next_name
    FROM ev WINDOW w AS (PARTITION BY user_id ORDER BY event_timestamp, kafka_partition, kafka_offset)
)
SELECT event_name, CASE WHEN epoch_us(next_at) - epoch_us(event_timestamp) <= 1800000000 THEN next_name END AS next_event_name,
       count(*) AS transitions, count(DISTINCT user_id) AS players,
       count(*) / sum(count(*)) OVER (PARTITION BY event_name) AS share
FROM n GROUP BY 1, 2
""")

# Players whose session holds each instant at which some session starts, or a day begins.
PEAK_CONCURRENT_PLAYERS = INACTIVITY_SESSIONS.replace(
    "SELECT user_id, min(event_timestamp) AS session_start", ", sessions AS MATERIALIZED (SELECT user_id, min(event_timestamp) AS session_start"
) + """),
over_midnight AS (SELECT * FROM sessions WHERE CAST(session_end AS DATE) > CAST(session_start AS DATE)),
instants AS (
    SELECT session_start AS moment FROM sessions
    UNION SELECT CAST(CAST(session_end AS DATE) AS TIMESTAMP) FROM over_midnight
    UNION SELECT CAST(CAST(session_start AS DATE) + INTERVAL 1 DAY AS TIMESTAMP) FROM over_midnight
),
online AS (
    SELECT moment, (SELECT count(*) FROM sessions WHERE session_start <= moment)
                 - (SELECT count(*) FROM sessions WHERE session_end < moment) AS players
    FROM instants
)
SELECT CAST(moment AS DATE) AS day, max(players) AS peak_players, arg_max(moment, (players, -epoch_us(moment))) AS peak_at
FROM online GROUP BY 1
"""

ITEMS_BOUGHT_TOGETHER = _with("""
, b AS MATERIALIZED (SELECT DISTINCT user_id, item_id FROM pur WHERE item_id IN (SELECT item_id FROM store_items)),
  n AS (SELECT item_id, count(*) AS buyers FROM b GROUP BY item_id),
  p AS (SELECT x.item_id AS item_a, y.item_id AS item_b, count(*) AS buyers_both
        FROM b x JOIN b y ON x.user_id = y.user_id AND x.item_id < y.item_id GROUP BY ALL)
SELECT item_a, item_b, na.buyers AS buyers_a, nb.buyers AS buyers_b, buyers_both,
       buyers_both * (SELECT count(DISTINCT user_id) FROM b) / (na.buyers * nb.buyers)::DOUBLE AS lift
FROM p JOIN n na ON na.item_id = item_a JOIN n nb ON nb.item_id = item_b
""")

_PROFILES = """
, prof AS (
    SELECT * EXCLUDE (rn) FROM (
        SELECT *, row_number() OVER (
            PARTITION BY user_id
            ORDER BY updated_at DESC NULLS LAST, level DESC NULLS LAST, game_version DESC NULLS LAST,
                     username DESC NULLS LAST, device_model DESC NULLS LAST, platform DESC NULLS LAST,
                     country DESC NULLS LAST, created_at DESC NULLS LAST) AS rn
        FROM players)
    WHERE rn = 1
)
"""

LATEST_PROFILES = _with(_PROFILES + """
SELECT user_id, username, device_model, platform, country, game_version, level,
       timezone('UTC', created_at) AS created_at, timezone('UTC', updated_at) AS updated_at
FROM prof
""")

PROFILE_DRIFT = _with(_PROFILES + """
SELECT v.user_id, count(*) AS events,
       count(*) FILTER (WHERE v.platform IS DISTINCT FROM p.platform) AS platform_mismatch,
       count(*) FILTER (WHERE v.country IS DISTINCT FROM p.country) AS country_mismatch
FROM valid v JOIN prof p ON v.user_id = p.user_id
GROUP BY v.user_id
HAVING count(*) FILTER (WHERE v.platform IS DISTINCT FROM p.platform) > 0
    OR count(*) FILTER (WHERE v.country IS DISTINCT FROM p.country) > 0
""")

UNKNOWN_USERS = _with("""
SELECT user_id, count(*) AS events, date_trunc('second', min(event_timestamp)) AS first_seen,
       date_trunc('second', max(event_timestamp)) AS last_seen
FROM valid WHERE user_id NOT IN (SELECT user_id FROM players)
GROUP BY user_id
""")

BROKER_MINUTE_VOLUME = _with("""
, rec AS (SELECT DISTINCT topic, kafka_partition, kafka_offset, kafka_ts, value FROM msg)
SELECT kafka_partition, date_trunc('minute', kafka_ts) AS minute, count(*) AS records,
       sum(coalesce(octet_length(encode(value)), 0))::BIGINT AS bytes,
       max(coalesce(octet_length(encode(value)), 0))::BIGINT AS max_bytes
FROM rec GROUP BY ALL
""")

BROKER_SILENT_MINUTES = _with("""
, per AS (SELECT date_trunc('minute', kafka_ts) AS minute, count(*) AS messages,
                 count(*) FILTER (WHERE decodable) AS decoded FROM msg GROUP BY ALL),
  rng AS (SELECT unnest(generate_series(min(minute), max(minute), INTERVAL 1 MINUTE)) AS minute FROM per)
SELECT r.minute, coalesce(p.messages, 0)::BIGINT AS messages
FROM rng r LEFT JOIN per p ON p.minute = r.minute
WHERE coalesce(p.decoded, 0) = 0
""")

REJECT_RATE_HOURLY = _with("""
, h AS (SELECT date_trunc('hour', kafka_ts) AS hour, count(*) AS messages FROM msg GROUP BY ALL)
SELECT date_trunc('hour', r.kafka_ts) AS hour, r.error_reason, count(*) AS rejects, h.messages,
       CAST(count(*) AS DOUBLE) / h.messages AS share
FROM rej r JOIN h ON h.hour = date_trunc('hour', r.kafka_ts)
GROUP BY date_trunc('hour', r.kafka_ts), r.error_reason, h.messages
""")

LATE_ARRIVAL_PROFILE = _with("""
, d AS (SELECT (epoch_us(kafka_ts) - epoch_us(event_timestamp)) / 1e6 AS delay FROM dec
        WHERE event_timestamp IS NOT NULL),
  b AS (SELECT CASE WHEN delay < 0 THEN 'ahead' WHEN delay <= 5 THEN 'on_time'
                    WHEN delay <= 60 THEN 'late_minute' WHEN delay <= 3600 THEN 'late_hour'
                    WHEN delay <= 86400 THEN 'late_day' ELSE 'late_days' END AS bucket FROM d),
  names(bucket) AS (VALUES ('ahead'), ('on_time'), ('late_minute'), ('late_hour'), ('late_day'), ('late_days'))
SELECT n.bucket, count(b.bucket) AS messages,
       CAST(count(b.bucket) AS DOUBLE) / (SELECT count(*) FROM d) AS share
FROM names n LEFT JOIN b ON b.bucket = n.bucket GROUP BY n.bucket
""")

CLOCK_SKEW_USERS = _with("""
, a AS (SELECT user_id, (epoch_us(event_timestamp) - epoch_us(kafka_ts)) / 1e6 AS ahead FROM dec
        WHERE event_timestamp IS NOT NULL AND user_id <> '')
SELECT user_id, count(*) AS ahead_rows, CAST(floor(max(ahead)) AS BIGINT) AS max_ahead_seconds
FROM a WHERE ahead > 300 GROUP BY user_id
""")

RETRIED_MESSAGES = _with("""
SELECT kafka_partition, min(kafka_offset) AS first_offset, max(kafka_offset) AS last_offset,
       count(DISTINCT kafka_offset) AS copies
FROM dec WHERE user_id <> '' AND event_timestamp IS NOT NULL
GROUP BY kafka_partition, value HAVING count(DISTINCT kafka_offset) >= 2
""")

DEDUPLICATED_MESSAGES = """
SELECT DISTINCT kafka_partition, kafka_offset, timezone('UTC', kafka_ts) AS kafka_ts, topic, msg_key, value
FROM game_messages
"""

CONSUMER_LAG = """
WITH latest AS (
    SELECT group_id, topic, kafka_partition,
           arg_max(committed_offset, struct_pack(t := commit_ts, o := committed_offset)) AS committed_offset
    FROM offset_commits GROUP BY ALL
),
ends AS (
    SELECT topic, kafka_partition, max(kafka_offset) + 1 AS end_offset, min(kafka_offset) AS first_offset
    FROM game_messages GROUP BY ALL
),
grid AS (SELECT DISTINCT c.group_id, e.topic, e.kafka_partition, e.end_offset, e.first_offset
         FROM offset_commits c JOIN ends e ON c.topic = e.topic)
SELECT g.group_id, g.kafka_partition, l.committed_offset, g.end_offset,
       coalesce(l.committed_offset, g.first_offset) AS resume_offset,
       greatest(g.end_offset - coalesce(l.committed_offset, g.first_offset), 0) AS lag
FROM grid g LEFT JOIN latest l
  ON l.group_id = g.group_id AND l.topic = g.topic AND l.kafka_partition = g.kafka_partition
"""

COMMIT_REWINDS = """
WITH o AS (
    SELECT group_id, kafka_partition, timezone('UTC', commit_ts) AS commit_ts, committed_offset,
           lag(committed_offset) OVER (PARTITION BY group_id, topic, kafka_partition
                                       ORDER BY commit_ts, committed_offset) AS previous_offset
    FROM offset_commits
)
SELECT group_id, kafka_partition, commit_ts, previous_offset, committed_offset,
       previous_offset - committed_offset AS reread
FROM o WHERE committed_offset < previous_offset
"""

PRICE_CHECK = _with("""
SELECT p.item_id, count(*) AS purchases, bool_or(s.item_id IS NOT NULL) AS in_catalogue,
       max(s.price_usd) AS list_price,
       count(*) FILTER (WHERE s.item_id IS NOT NULL
                        AND (TRY_CAST(p.revenue_usd AS DECIMAL(38,10)) IS NULL
                             OR TRY_CAST(p.revenue_usd AS DECIMAL(38,10)) <> s.price_usd)) AS off_price,
       sum(TRY_CAST(p.revenue_usd AS DOUBLE)) AS paid_total
FROM pur p LEFT JOIN store_items s ON s.item_id = p.item_id
GROUP BY p.item_id
""")

EVENT_PARAMS_COLUMNS = _with("""
, e AS (SELECT *, CASE WHEN (CASE WHEN json_valid(event_params) THEN json_type(event_params) END) = 'OBJECT'
                       THEN event_params END AS ep FROM valid)
SELECT kafka_partition, kafka_offset, event_name, user_id,
       CASE WHEN json_type(ep, '$.item_id') = 'VARCHAR' THEN json_extract_string(ep, '$.item_id') END AS item_id,
       CASE WHEN json_type(ep, '$.value') IN ('BIGINT', 'UBIGINT', 'DOUBLE', 'VARCHAR')
            THEN TRY_CAST(json_extract_string(ep, '$.value') AS DOUBLE) END AS amount,
       CASE WHEN json_type(ep, '$.currency') = 'VARCHAR' THEN json_extract_string(ep, '$.currency') END AS currency,
       CASE WHEN json_type(ep, '$.level_number') IN ('BIGINT', 'UBIGINT')
            THEN TRY_CAST(json_extract_string(ep, '$.level_number') AS INTEGER) END AS level_number,
       CASE WHEN json_type(ep, '$.difficulty') = 'VARCHAR' THEN json_extract_string(ep, '$.difficulty') END
           AS difficulty,
       CASE WHEN json_type(ep, '$.duration_sec') IN ('BIGINT', 'UBIGINT')
            THEN TRY_CAST(json_extract_string(ep, '$.duration_sec') AS INTEGER) END AS duration_sec,
       CASE WHEN json_type(ep, '$.ad_network') = 'VARCHAR' THEN json_extract_string(ep, '$.ad_network') END
           AS ad_network,
       CASE WHEN json_type(ep, '$.placement') = 'VARCHAR' THEN json_extract_string(ep, '$.placement') END
           AS placement
FROM e
""")

# Query name -> statement of its result.
# Rows the streaming metrics job drops when the topic arrives one broker
# minute at a time: the watermark of a minute is the largest event time of all
# decoded rows of earlier minutes, less five seconds.
LATE_ROWS_DROPPED = _with("""
, units AS (
    SELECT date_trunc('minute', kafka_ts) AS unit, max(event_timestamp) AS mx FROM dec GROUP BY 1
),
  marks AS (
    SELECT unit,
           max(mx) OVER (ORDER BY unit ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)
               - INTERVAL 5 SECOND AS wm
    FROM units
),
  cells AS (
    SELECT date_trunc('minute', kafka_ts) AS unit,
           time_bucket(INTERVAL 1 MINUTE, event_timestamp) AS window_start
    FROM metric_rows
)
SELECT window_start, count(*) AS dropped_rows
FROM cells JOIN marks USING (unit)
WHERE window_start + INTERVAL 1 MINUTE <= wm
GROUP BY window_start
""")


# Window metrics of groups that lost a late row, from all their rows, with the rows that the stream counted.
LATE_METRICS_REPAIRED = LATE_ROWS_DROPPED[: LATE_ROWS_DROPPED.index("  cells AS (")] + """
  arrived AS (
    SELECT *, coalesce(time_bucket(INTERVAL 1 MINUTE, event_timestamp) + INTERVAL 1 MINUTE <= wm, false) AS late
    FROM metric_rows JOIN marks ON unit = date_trunc('minute', kafka_ts)
)
SELECT time_bucket(INTERVAL 1 MINUTE, event_timestamp) AS window_start,
       time_bucket(INTERVAL 1 MINUTE, event_timestamp) + INTERVAL 1 MINUTE AS window_end,
       event_name, platform, country,
       count(*) AS event_count, count(DISTINCT user_id) AS unique_users, count(DISTINCT session_id) AS unique_sessions,
       count(*) FILTER (WHERE NOT late) AS streamed_events
FROM arrived GROUP BY ALL HAVING bool_or(late)
"""

# Per event field over decodable messages: absent or JSON null, the empty
# string, and values that are not of the field's form.
SCHEMA_FIELD_AUDIT = _with(r"""
, per_field AS (
    SELECT unnest(['event_timestamp', 'user_id', 'username', 'session_id', 'platform', 'country',
                   'game_version', 'level', 'event_name', 'device_model', 'event_params']) AS field,
           value
    FROM msg WHERE decodable
),
  probed AS (
    SELECT field,
           json_type(value, '$.' || field) AS kind,
           json_extract_string(value, '$.' || field) AS txt
    FROM per_field
),
  flagged AS (
    SELECT field,
           kind IS NULL OR kind = 'NULL' AS missing,
           coalesce(kind = 'VARCHAR' AND txt = '', false) AS empty,
           CASE field
               WHEN 'event_timestamp' THEN kind = 'VARCHAR'
                    AND regexp_full_match(txt, '\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}(\.\d{1,9})?')
                    AND TRY_CAST(txt AS TIMESTAMP) IS NOT NULL
               WHEN 'level' THEN (kind IN ('BIGINT', 'UBIGINT') AND TRY_CAST(txt AS INTEGER) IS NOT NULL)
                    OR (kind = 'VARCHAR' AND regexp_full_match(trim(txt), '[+-]?\d+')
                        AND TRY_CAST(trim(txt) AS INTEGER) IS NOT NULL)
               WHEN 'event_params' THEN kind = 'VARCHAR' AND json_valid(txt)
               ELSE kind = 'VARCHAR'
           END AS well_formed
    FROM probed
)
SELECT field, count(*) AS rows,
       count(*) FILTER (WHERE missing) AS missing,
       count(*) FILTER (WHERE empty) AS empty,
       count(*) FILTER (WHERE NOT missing AND NOT empty AND NOT coalesce(well_formed, false)) AS bad_type
FROM flagged
GROUP BY field
""")


# The final event-time watermark of a stream that has read every message:
# the largest parsed event time of all decoded rows, less five seconds.
_FINAL_WATERMARK = """
, mark AS (SELECT max(event_timestamp) - INTERVAL 5 SECOND AS wm FROM dec)
"""

# Window metrics a stream has emitted once every message has arrived.
SESSION_METRICS_CLOSED = _with(_FINAL_WATERMARK + """
, per_minute AS (
    SELECT time_bucket(INTERVAL 1 MINUTE, event_timestamp) AS window_start,
           event_name, platform, country,
           count(*) AS event_count, count(DISTINCT user_id) AS unique_users,
           count(DISTINCT session_id) AS unique_sessions
    FROM metric_rows
    GROUP BY ALL
)
SELECT window_start, window_start + INTERVAL 1 MINUTE AS window_end, event_name, platform, country,
       event_count, unique_users, unique_sessions
FROM per_minute, mark
WHERE window_start + INTERVAL 1 MINUTE <= wm
""")

# The same closed windows as published messages read back: bounds as text.
SESSION_METRICS_TOPIC = _with(_FINAL_WATERMARK + """
, per_minute AS (
    SELECT time_bucket(INTERVAL 1 MINUTE, event_timestamp) AS window_start,
           event_name, platform, country,
           count(*) AS event_count, count(DISTINCT user_id) AS unique_users,
           count(DISTINCT session_id) AS unique_sessions
    FROM metric_rows
    GROUP BY ALL
)
SELECT strftime(window_start, '%Y-%m-%d %H:%M:%S') AS window_start,
       strftime(window_start + INTERVAL 1 MINUTE, '%Y-%m-%d %H:%M:%S') AS window_end,
       event_name, platform, country, event_count, unique_users, unique_sessions
FROM per_minute, mark
WHERE window_start + INTERVAL 1 MINUTE <= wm
""")

# Closed windows as stored: NULL dimensions as '', one row per key.
_STORED_CLOSED_METRICS = _FINAL_WATERMARK + """
, m AS (
    SELECT time_bucket(INTERVAL 1 MINUTE, event_timestamp) AS window_start,
           coalesce(event_name, '') AS event_name, coalesce(platform, '') AS platform,
           coalesce(country, '') AS country,
           count(*) AS event_count, count(DISTINCT user_id) AS unique_users,
           count(DISTINCT session_id) AS unique_sessions
    FROM metric_rows
    GROUP BY time_bucket(INTERVAL 1 MINUTE, event_timestamp), event_name, platform, country
),
closed AS (
    SELECT window_start, window_start + INTERVAL 1 MINUTE AS window_end, event_name, platform, country,
           max(struct_pack(event_count := event_count, unique_users := unique_users,
                           unique_sessions := unique_sessions)) AS r
    FROM m, mark
    WHERE window_start + INTERVAL 1 MINUTE <= wm
    GROUP BY ALL
),
closed_metrics AS (
    SELECT window_start, window_end, event_name, platform, country,
           r.event_count AS event_count, r.unique_users AS unique_users, r.unique_sessions AS unique_sessions
    FROM closed
)
"""

METRICS_SNAPSHOT = _with(_STORED_CLOSED_METRICS + "SELECT * FROM closed_metrics")

# Rows per stored table after the four streaming jobs have read every message.
TABLE_ROW_COUNTS = _with_stored_text(_STORED_CLOSED_METRICS + _STORED_REVENUE + """
SELECT 'raw_events' AS table_name, count(*)::BIGINT AS row_count FROM valid
UNION ALL SELECT 'session_metrics', count(*)::BIGINT FROM closed_metrics
UNION ALL SELECT 'player_revenue', count(*)::BIGINT FROM player_revenue
UNION ALL SELECT 'dead_letter_events', count(*)::BIGINT FROM rej
""")

# Messages per processed topic and rows in the table loaded from it.
TOPICS_AND_TABLES = _with_stored_text(_STORED_CLOSED_METRICS + _STORED_REVENUE + """
SELECT 'raw_events' AS table_name, 'processed_raw_events' AS topic, count(*)::BIGINT AS published,
       count(*)::BIGINT AS row_count FROM valid
UNION ALL SELECT 'session_metrics', 'processed_session_metrics',
       (SELECT count(*) FROM (SELECT DISTINCT time_bucket(INTERVAL 1 MINUTE, event_timestamp) AS w, event_name, platform, country
                              FROM metric_rows), mark WHERE w + INTERVAL 1 MINUTE <= wm),
       count(*)::BIGINT FROM closed_metrics
UNION ALL SELECT 'player_revenue', 'processed_player_revenue', (SELECT count(*) FROM pur), count(*)::BIGINT FROM player_revenue
UNION ALL SELECT 'dead_letter_events', 'processed_dead_letter', count(*)::BIGINT, count(*)::BIGINT FROM rej
""")

# Valid events per UTC day and platform for the days a stream has closed.
DAILY_ACTIVE_USERS_CLOSED = _with(_FINAL_WATERMARK + """
SELECT CAST(event_timestamp AS DATE) AS day, platform,
       count(DISTINCT user_id) AS active_users, count(*) AS events
FROM valid, mark
WHERE CAST(CAST(event_timestamp AS DATE) + INTERVAL 1 DAY AS TIMESTAMP) <= wm
GROUP BY ALL
""")

# Per player, the revenue and purchases summed over the whole stream.
RUNNING_REVENUE_TOTALS = _with("""
SELECT user_id, CAST(sum(amount) AS DECIMAL(18,4)) AS total_revenue_usd, count(*)::BIGINT AS purchase_count
FROM pur GROUP BY user_id
""")

# Events rejected for a missing platform, loaded with the platform of the player's profile.
REJECTS_RELOADED = _with(_PROFILES + """
SELECT d.kafka_partition, d.kafka_offset, date_trunc('second', event_timestamp) AS event_timestamp,
       CAST(event_timestamp AS DATE) AS event_date, event_name, d.user_id, '' AS username,
       coalesce(session_id, '') AS session_id, p.platform, coalesce(d.country, '') AS country,
       coalesce(d.game_version, '') AS game_version,
       CAST(((coalesce(d.level, 0) % 65536) + 65536) % 65536 AS INTEGER) AS level,
       '' AS device_model, coalesce(event_params, '') AS event_params
FROM dec d JOIN prof p ON d.user_id = p.user_id
WHERE d.user_id <> '' AND event_name <> '' AND coalesce(d.platform, '') = '' AND p.platform <> ''
  AND event_timestamp > TIMESTAMP '2020-01-01 00:00:00'
""")

# The raw events load with the username and device model carried through.
RAW_EVENTS_WITH_PROFILE = _with("""
SELECT date_trunc('second', event_timestamp) AS event_timestamp,
       CAST(event_timestamp AS DATE) AS event_date,
       coalesce(event_name, '') AS event_name, coalesce(user_id, '') AS user_id,
       coalesce(username, '') AS username,
       coalesce(session_id, '') AS session_id, coalesce(platform, '') AS platform,
       coalesce(country, '') AS country, coalesce(game_version, '') AS game_version,
       CAST(((coalesce(level, 0) % 65536) + 65536) % 65536 AS INTEGER) AS level,
       coalesce(device_model, '') AS device_model, coalesce(event_params, '') AS event_params
FROM valid
""")


# Valid events published as JSON with explicit nulls and read back with
# column defaults: '' for text, 0 for level (not wrapped).
PROCESSED_RAW_ROUND_TRIP = _with("""
SELECT date_trunc('second', event_timestamp) AS event_timestamp,
       coalesce(event_name, '') AS event_name, coalesce(user_id, '') AS user_id,
       coalesce(session_id, '') AS session_id, coalesce(platform, '') AS platform,
       coalesce(country, '') AS country, coalesce(game_version, '') AS game_version,
       coalesce(level, 0) AS level, coalesce(event_params, '') AS event_params
FROM valid
""")

# The revenue table with amounts read straight from text as decimals,
# rounded half away from zero to four places; anything else counts 0.
PLAYER_REVENUE_EXACT = _with("""
, exact AS (
    SELECT *, coalesce(TRY_CAST(round(TRY_CAST(revenue_usd AS DECIMAL(38,10)), 4) AS DECIMAL(18,4)),
                       0::DECIMAL(18,4)) AS exact_amount
    FROM pur
)
SELECT coalesce(user_id, '') AS user_id, max(coalesce(username, '')) AS username,
       coalesce(country, '') AS country, coalesce(platform, '') AS platform,
       CAST(sum(exact_amount) AS DECIMAL(18,4)) AS total_revenue_usd, count(*)::BIGINT AS purchase_count
FROM exact
GROUP BY coalesce(country, ''), coalesce(user_id, ''), coalesce(platform, '')
""")

# Records from the raw-events group's resume offsets on, each record once,
# loaded as raw events with their position.
_RESUME_POSITIONS = """
WITH latest AS (
    SELECT kafka_partition,
           arg_max(committed_offset, struct_pack(t := commit_ts, o := committed_offset)) AS committed_offset
    FROM offset_commits WHERE group_id = 'telemetry-raw' GROUP BY ALL
),
firsts AS (SELECT kafka_partition, min(kafka_offset) AS first_offset FROM game_messages GROUP BY ALL),
positions AS (
    SELECT f.kafka_partition, coalesce(l.committed_offset, f.first_offset) AS resume_offset
    FROM firsts f LEFT JOIN latest l USING (kafka_partition)
),
pending AS (
    SELECT DISTINCT g.kafka_partition, g.kafka_offset, g.kafka_ts, g.topic, g.value
    FROM game_messages g JOIN positions p USING (kafka_partition)
    WHERE g.kafka_offset >= p.resume_offset
),
"""

RESUMED_RAW_EVENTS = (
    _RESUME_POSITIONS
    + _DECODE.strip().replace("FROM game_messages", "FROM pending", 1)
    + """
SELECT kafka_partition, kafka_offset,
       date_trunc('second', event_timestamp) AS event_timestamp,
       CAST(event_timestamp AS DATE) AS event_date,
       coalesce(event_name, '') AS event_name, coalesce(user_id, '') AS user_id, '' AS username,
       coalesce(session_id, '') AS session_id, coalesce(platform, '') AS platform,
       coalesce(country, '') AS country, coalesce(game_version, '') AS game_version,
       CAST(((coalesce(level, 0) % 65536) + 65536) % 65536 AS INTEGER) AS level,
       '' AS device_model, coalesce(event_params, '') AS event_params
FROM valid
"""
)


BY_QUERY = {
    "decode_game_messages": DECODED_EVENTS,
    "valid_events": VALID_EVENTS,
    "purchase_events": PURCHASE_EVENTS,
    "dead_letter_breakdown": DEAD_LETTER_BREAKDOWN,
    "raw_events_load": RAW_EVENTS_ROWS,
    "session_metrics_batch": SESSION_METRICS_PER_MINUTE,
    "session_metrics_table": SESSION_METRICS_STORED,
    "player_revenue_table": PLAYER_REVENUE_STORED,
    "top_players": TOP_PLAYERS,
    "latest_platform_activity": LATEST_PLATFORM_ACTIVITY,
    "revenue_per_player": REVENUE_PER_PLAYER,
    "platform_activity": PLATFORM_ACTIVITY,
    "null_timestamp_events": NULL_TIMESTAMP_EVENTS,
    "message_accounting": MESSAGE_OUTCOMES,
    "daily_active_users": DAILY_ACTIVE_USERS,
    "hourly_metrics_rollup": HOURLY_METRICS,
    "revenue_by_day_country": REVENUE_BY_DAY_COUNTRY,
    "revenue_by_item": REVENUE_BY_ITEM,
    "daily_monetization": DAILY_MONETIZATION,
    "level_funnel": LEVEL_FUNNEL,
    "session_summary": SESSION_SUMMARY,
    "sessionize_by_inactivity": INACTIVITY_SESSIONS,
    "event_transitions": EVENT_TRANSITIONS,
    "peak_concurrent_players": PEAK_CONCURRENT_PLAYERS,
    "revenue_by_last_ad": REVENUE_BY_LAST_AD,
    "items_bought_together": ITEMS_BOUGHT_TOGETHER,
    "first_purchase_per_player": FIRST_PURCHASES,
    "running_revenue_per_player": RUNNING_REVENUE,
    "retention_cohorts": RETENTION_COHORTS,
    "version_adoption_daily": VERSION_ADOPTION,
    "ad_impressions_by_network": AD_IMPRESSIONS,
    "event_mix_by_platform": EVENT_MIX,
    "top_users_by_events": TOP_USERS_BY_EVENTS,
    "player_activity_summary": PLAYER_ACTIVITY,
    "purchase_currency_mix": CURRENCY_MIX,
    "player_profile_latest": LATEST_PROFILES,
    "profile_drift": PROFILE_DRIFT,
    "unknown_users": UNKNOWN_USERS,
    "broker_minute_volume": BROKER_MINUTE_VOLUME,
    "broker_silent_minutes": BROKER_SILENT_MINUTES,
    "reject_rate_hourly": REJECT_RATE_HOURLY,
    "late_arrival_profile": LATE_ARRIVAL_PROFILE,
    "clock_skew_users": CLOCK_SKEW_USERS,
    "retried_messages": RETRIED_MESSAGES,
    "dedup_game_messages": DEDUPLICATED_MESSAGES,
    "consumer_lag": CONSUMER_LAG,
    "commit_rewinds": COMMIT_REWINDS,
    "purchase_price_check": PRICE_CHECK,
    "event_params_extract": EVENT_PARAMS_COLUMNS,
    "late_rows_dropped": LATE_ROWS_DROPPED,
    "late_metrics_repair": LATE_METRICS_REPAIRED,
    "dead_letter_reprocess": REJECTS_RELOADED,
    "schema_field_audit": SCHEMA_FIELD_AUDIT,
    "raw_events_with_profile": RAW_EVENTS_WITH_PROFILE,
    "replay_idempotent_revenue": PLAYER_REVENUE_STORED,
    "revenue_table_compaction": PLAYER_REVENUE_STORED,
    "processed_topic_round_trip": PROCESSED_RAW_ROUND_TRIP,
    "purchase_topic_ingest": PURCHASES_INGESTED,
    "metrics_topic_ingest": METRICS_INGESTED,
    "revenue_exact_decimal": PLAYER_REVENUE_EXACT,
    "resume_from_commits": RESUMED_RAW_EVENTS,
}

# Streaming jobs: what a reader sees once a stream has read every message.
STREAM_BY_QUERY = {
    "session_metrics_stream": SESSION_METRICS_CLOSED,
    "stream_session_metrics_topic": SESSION_METRICS_TOPIC,
    "metrics_table_compaction": METRICS_SNAPSHOT,
    "telemetry_fanout": TABLE_ROW_COUNTS,
    "backfill_available_now": TABLE_ROW_COUNTS,
    "stream_topics_to_tables": TOPICS_AND_TABLES,
    "stream_daily_active_users": DAILY_ACTIVE_USERS_CLOSED,
    "stream_running_revenue": RUNNING_REVENUE_TOTALS,
    "stream_raw_events": RAW_EVENTS_ROWS,
    "stream_player_revenue_upsert": PLAYER_REVENUE_STORED,
    "stream_dedup_messages": DEDUPLICATED_MESSAGES,
}

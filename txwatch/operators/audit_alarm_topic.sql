-- Alarms that the five rules raise on the captured transactions, against the published ones.
WITH card_rules AS (
    WITH raw AS (
        SELECT "partition", "offset", "timestamp" AS event_time, decode(value) AS txt
        FROM bus_records WHERE topic = 'Transactions'
    ),
    m AS (
        SELECT *, CASE WHEN json_valid(txt) THEN json_type(txt) = 'OBJECT' ELSE false END AS decoded FROM raw
    ),
    t AS (
        SELECT "partition", "offset", event_time,
            json_extract_string(txt, '$.card_id') AS card_id,
            json_extract_string(txt, '$.user_id') AS user_id,
            CASE WHEN regexp_full_match(json_extract_string(txt, '$.card_limit'), '-?[0-9]+(\.[0-9]+)?([eE][+-]?[0-9]+)?') THEN CAST(json_extract_string(txt, '$.card_limit') AS DOUBLE) END AS card_limit,
            CASE WHEN regexp_full_match(json_extract_string(txt, '$.latitude'), '-?[0-9]+(\.[0-9]+)?([eE][+-]?[0-9]+)?') THEN CAST(json_extract_string(txt, '$.latitude') AS DOUBLE) END AS latitude,
            CASE WHEN regexp_full_match(json_extract_string(txt, '$.longitude'), '-?[0-9]+(\.[0-9]+)?([eE][+-]?[0-9]+)?') THEN CAST(json_extract_string(txt, '$.longitude') AS DOUBLE) END AS longitude,
            CASE WHEN regexp_full_match(json_extract_string(txt, '$.transaction_value'), '-?[0-9]+(\.[0-9]+)?([eE][+-]?[0-9]+)?') THEN CAST(json_extract_string(txt, '$.transaction_value') AS DOUBLE) END AS transaction_value,
            json_extract_string(txt, '$.timestamp') AS timestamp
        FROM m WHERE decoded
    ),
    r AS (
        SELECT * FROM t WHERE card_id IS NOT NULL AND transaction_value IS NOT NULL AND NOT isnan(transaction_value)
    ),
    w AS (
        SELECT *,
            arg_min_null(card_limit, ("partition", "offset")) OVER (PARTITION BY card_id, epoch_us(event_time) // 300000000) AS first_limit
        FROM r
    ),
    b AS (
        SELECT *, count(*) FILTER (WHERE transaction_value > first_limit)
            OVER (PARTITION BY card_id, epoch_us(event_time) // 300000000) AS breaches
        FROM w
    ),
    s AS (
        SELECT *,
            avg(transaction_value) OVER (PARTITION BY card_id ORDER BY "partition", "offset" ROWS BETWEEN 99 PRECEDING AND CURRENT ROW) AS moving_avg,
            row_number() OVER (PARTITION BY card_id ORDER BY "partition", "offset") AS pos,
            lag(latitude) OVER (PARTITION BY card_id ORDER BY "partition", "offset") AS plat,
            lag(longitude) OVER (PARTITION BY card_id ORDER BY "partition", "offset") AS plon
        FROM r
    )
    SELECT "partition", "offset", card_id, user_id, card_limit, latitude, longitude, transaction_value, "timestamp", 'Limit breach detected' AS anomaly
    FROM b WHERE breaches >= 3 AND transaction_value > first_limit
    UNION ALL
    SELECT "partition", "offset", card_id, user_id, card_limit, latitude, longitude, transaction_value, "timestamp", 'Much different from average'
    FROM s WHERE pos > 50 AND transaction_value > 3 * moving_avg
    UNION ALL
    SELECT "partition", "offset", card_id, user_id, card_limit, latitude, longitude, transaction_value, "timestamp", 'location change'
    FROM s WHERE pos > 1 AND (plat IS DISTINCT FROM latitude OR plon IS DISTINCT FROM longitude)
),
threshold_rule AS (
    WITH raw AS (
        SELECT topic, "partition", "offset", "timestamp" AS message_time, decode(value) AS txt FROM bus_records
    ),
    m AS (
        SELECT *, CASE WHEN json_valid(txt) THEN json_type(txt) = 'OBJECT' ELSE false END AS decoded FROM raw
    ),
    f AS (
        SELECT topic, "partition", "offset", message_time, txt, decoded,
            CASE WHEN decoded THEN json_extract_string(txt, '$.card_id') END AS card_id,
            CASE WHEN decoded THEN json_extract_string(txt, '$.user_id') END AS user_id,
            CASE WHEN decoded AND regexp_full_match(json_extract_string(txt, '$.card_limit'), '-?[0-9]+(\.[0-9]+)?([eE][+-]?[0-9]+)?') THEN CAST(json_extract_string(txt, '$.card_limit') AS DOUBLE) END AS card_limit,
            CASE WHEN decoded AND regexp_full_match(json_extract_string(txt, '$.latitude'), '-?[0-9]+(\.[0-9]+)?([eE][+-]?[0-9]+)?') THEN CAST(json_extract_string(txt, '$.latitude') AS DOUBLE) END AS latitude,
            CASE WHEN decoded AND regexp_full_match(json_extract_string(txt, '$.longitude'), '-?[0-9]+(\.[0-9]+)?([eE][+-]?[0-9]+)?') THEN CAST(json_extract_string(txt, '$.longitude') AS DOUBLE) END AS longitude,
            CASE WHEN decoded AND regexp_full_match(json_extract_string(txt, '$.transaction_value'), '-?[0-9]+(\.[0-9]+)?([eE][+-]?[0-9]+)?') THEN CAST(json_extract_string(txt, '$.transaction_value') AS DOUBLE) END AS transaction_value,
            CASE WHEN decoded THEN json_extract_string(txt, '$.timestamp') END AS timestamp,
            CASE WHEN decoded THEN json_extract_string(txt, '$.anomaly') END AS anomaly,
            CASE WHEN decoded THEN json_extract_string(txt, '$.message') END AS message,
            CASE WHEN decoded THEN list_contains(json_keys(txt), 'anomaly') ELSE false END AS has_anomaly,
            CASE WHEN decoded THEN list_contains(json_keys(txt), 'message') ELSE false END AS has_message
        FROM m
    )
    SELECT "partition", "offset", card_id, user_id, card_limit, latitude, longitude, transaction_value, "timestamp", 'Transaction bigger than  100' AS message
    FROM f WHERE topic = 'Transactions' AND decoded AND transaction_value > 100 AND NOT isnan(transaction_value)
),
block_rule AS (
    WITH raw AS (
        SELECT topic, "partition", "offset", "timestamp" AS message_time, decode(value) AS txt FROM bus_records
    ),
    m AS (
        SELECT *, CASE WHEN json_valid(txt) THEN json_type(txt) = 'OBJECT' ELSE false END AS decoded FROM raw
    ),
    f AS (
        SELECT topic, "partition", "offset", message_time, txt, decoded,
            CASE WHEN decoded THEN json_extract_string(txt, '$.card_id') END AS card_id,
            CASE WHEN decoded THEN json_extract_string(txt, '$.user_id') END AS user_id,
            CASE WHEN decoded AND regexp_full_match(json_extract_string(txt, '$.card_limit'), '-?[0-9]+(\.[0-9]+)?([eE][+-]?[0-9]+)?') THEN CAST(json_extract_string(txt, '$.card_limit') AS DOUBLE) END AS card_limit,
            CASE WHEN decoded AND regexp_full_match(json_extract_string(txt, '$.latitude'), '-?[0-9]+(\.[0-9]+)?([eE][+-]?[0-9]+)?') THEN CAST(json_extract_string(txt, '$.latitude') AS DOUBLE) END AS latitude,
            CASE WHEN decoded AND regexp_full_match(json_extract_string(txt, '$.longitude'), '-?[0-9]+(\.[0-9]+)?([eE][+-]?[0-9]+)?') THEN CAST(json_extract_string(txt, '$.longitude') AS DOUBLE) END AS longitude,
            CASE WHEN decoded AND regexp_full_match(json_extract_string(txt, '$.transaction_value'), '-?[0-9]+(\.[0-9]+)?([eE][+-]?[0-9]+)?') THEN CAST(json_extract_string(txt, '$.transaction_value') AS DOUBLE) END AS transaction_value,
            CASE WHEN decoded THEN json_extract_string(txt, '$.timestamp') END AS timestamp,
            CASE WHEN decoded THEN json_extract_string(txt, '$.anomaly') END AS anomaly,
            CASE WHEN decoded THEN json_extract_string(txt, '$.message') END AS message,
            CASE WHEN decoded THEN list_contains(json_keys(txt), 'anomaly') ELSE false END AS has_anomaly,
            CASE WHEN decoded THEN list_contains(json_keys(txt), 'message') ELSE false END AS has_message
        FROM m
    ),
    n AS (
        SELECT *, row_number() OVER (PARTITION BY "partition" ORDER BY "offset") - 1 AS i FROM f
        WHERE topic = 'Transactions' AND decoded AND transaction_value IS NOT NULL AND NOT isnan(transaction_value)
    ),
    s AS (
        SELECT *, i % 30 + 1 AS block_row,
            avg(transaction_value) OVER (PARTITION BY "partition", i // 30 ORDER BY "offset" ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS m,
            stddev_pop(transaction_value) OVER (PARTITION BY "partition", i // 30 ORDER BY "offset" ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS sd
        FROM n
    )
    SELECT "partition", "offset", card_id, user_id, card_limit, latitude, longitude, transaction_value, "timestamp", 'Anomalous transaction detected' AS message
    FROM s WHERE block_row > 10 AND sd > 0 AND abs(transaction_value - m) > 3 * sd
),
expected AS (
    SELECT anomaly AS label, card_id, "timestamp", transaction_value FROM card_rules
    UNION SELECT message, card_id, "timestamp", transaction_value FROM threshold_rule
    UNION SELECT message, card_id, "timestamp", transaction_value FROM block_rule
),
published AS (
    WITH raw AS (
        SELECT topic, "partition", "offset", "timestamp" AS message_time, decode(value) AS txt FROM bus_records
    ),
    m AS (
        SELECT *, CASE WHEN json_valid(txt) THEN json_type(txt) = 'OBJECT' ELSE false END AS decoded FROM raw
    ),
    f AS (
        SELECT topic, "partition", "offset", message_time, txt, decoded,
            CASE WHEN decoded THEN json_extract_string(txt, '$.card_id') END AS card_id,
            CASE WHEN decoded THEN json_extract_string(txt, '$.user_id') END AS user_id,
            CASE WHEN decoded AND regexp_full_match(json_extract_string(txt, '$.card_limit'), '-?[0-9]+(\.[0-9]+)?([eE][+-]?[0-9]+)?') THEN CAST(json_extract_string(txt, '$.card_limit') AS DOUBLE) END AS card_limit,
            CASE WHEN decoded AND regexp_full_match(json_extract_string(txt, '$.latitude'), '-?[0-9]+(\.[0-9]+)?([eE][+-]?[0-9]+)?') THEN CAST(json_extract_string(txt, '$.latitude') AS DOUBLE) END AS latitude,
            CASE WHEN decoded AND regexp_full_match(json_extract_string(txt, '$.longitude'), '-?[0-9]+(\.[0-9]+)?([eE][+-]?[0-9]+)?') THEN CAST(json_extract_string(txt, '$.longitude') AS DOUBLE) END AS longitude,
            CASE WHEN decoded AND regexp_full_match(json_extract_string(txt, '$.transaction_value'), '-?[0-9]+(\.[0-9]+)?([eE][+-]?[0-9]+)?') THEN CAST(json_extract_string(txt, '$.transaction_value') AS DOUBLE) END AS transaction_value,
            CASE WHEN decoded THEN json_extract_string(txt, '$.timestamp') END AS timestamp,
            CASE WHEN decoded THEN json_extract_string(txt, '$.anomaly') END AS anomaly,
            CASE WHEN decoded THEN json_extract_string(txt, '$.message') END AS message,
            CASE WHEN decoded THEN list_contains(json_keys(txt), 'anomaly') ELSE false END AS has_anomaly,
            CASE WHEN decoded THEN list_contains(json_keys(txt), 'message') ELSE false END AS has_message
        FROM m
    ),
    feed AS (
        SELECT topic, "partition", "offset", message_time AS event_time, card_id, user_id, card_limit,
               transaction_value, "timestamp", coalesce(anomaly, message) AS label,
               CASE WHEN topic = 'Transactions' THEN 0 ELSE 1 END AS topic_rank
        FROM f WHERE decoded AND topic IN ('Transactions', 'Alarm')
    )
    SELECT DISTINCT label, card_id, "timestamp", transaction_value FROM feed
    WHERE topic = 'Alarm' AND label IS NOT NULL
),
sides AS (
    SELECT *, 1 AS raised, 0 AS sent FROM expected UNION ALL SELECT *, 0, 1 FROM published
)
SELECT label, card_id, "timestamp", transaction_value,
       CASE WHEN sum(raised) = 0 THEN 'unexpected' WHEN sum(sent) = 0 THEN 'missing' ELSE 'both' END AS status
FROM sides GROUP BY ALL

-- Transaction and alarm messages in the feed.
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
SELECT count(*) FILTER (WHERE topic = 'Transactions') AS transactions, count(*) FILTER (WHERE topic = 'Alarm') AS alarms FROM feed

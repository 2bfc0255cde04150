-- Seconds from the earliest matching transaction message to each alarm message.
WITH raw AS (
    SELECT topic, "partition", "offset", "timestamp" AS message_time, decode(value) AS txt FROM bus_records
),
m AS (
    SELECT *, CASE WHEN json_valid(txt) THEN json_type(txt) = 'OBJECT' ELSE false END AS decoded FROM raw
),
f AS (
    SELECT topic, "partition", "offset", message_time,
        json_extract_string(txt, '$.card_id') AS card_id,
        json_extract_string(txt, '$."timestamp"') AS ts,
        CASE WHEN regexp_full_match(json_extract_string(txt, '$.transaction_value'), '-?[0-9]+(\.[0-9]+)?([eE][+-]?[0-9]+)?')
             THEN CAST(json_extract_string(txt, '$.transaction_value') AS DOUBLE) END AS amount,
        coalesce(json_extract_string(txt, '$.anomaly'), json_extract_string(txt, '$.message')) AS label
    FROM m WHERE decoded
),
tx AS (
    SELECT card_id, ts, amount, min(message_time) AS transaction_time FROM f
    WHERE topic = 'Transactions' AND card_id IS NOT NULL AND ts IS NOT NULL AND amount IS NOT NULL AND NOT isnan(amount)
    GROUP BY ALL
)
SELECT a."partition", a."offset", a.label,
       (epoch_us(a.message_time) - epoch_us(tx.transaction_time)) / 1e6 AS latency_seconds
FROM f a JOIN tx ON a.card_id = tx.card_id AND a.ts = tx.ts AND a.amount = tx.amount
WHERE a.topic = 'Alarm'

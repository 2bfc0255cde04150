-- Blocks of an hour after alarms of the card rules, with the charges strictly inside them.
WITH RECURSIVE t AS (
    SELECT DISTINCT * FROM card_events
    WHERE card_id IS NOT NULL AND transaction_value IS NOT NULL AND NOT isnan(transaction_value)
),
w AS (
    SELECT *,
        arg_min_null(card_limit, seq) OVER (PARTITION BY card_id, epoch_us(event_time) // 300000000) AS first_limit
    FROM t
),
b AS (
    SELECT *, count(*) FILTER (WHERE transaction_value > first_limit)
        OVER (PARTITION BY card_id, epoch_us(event_time) // 300000000) AS breaches
    FROM w
),
s AS (
    SELECT *,
        avg(transaction_value) OVER (PARTITION BY card_id ORDER BY seq ROWS BETWEEN 99 PRECEDING AND CURRENT ROW) AS moving_avg,
        row_number() OVER (PARTITION BY card_id ORDER BY seq) AS pos,
        lag(latitude) OVER (PARTITION BY card_id ORDER BY seq) AS plat,
        lag(longitude) OVER (PARTITION BY card_id ORDER BY seq) AS plon
    FROM t
),
d AS (
SELECT seq, card_id, user_id, card_limit, latitude, longitude, transaction_value, "timestamp", event_time,
       'Limit breach detected' AS anomaly
FROM b WHERE breaches >= 3 AND transaction_value > first_limit
UNION ALL
SELECT seq, card_id, user_id, card_limit, latitude, longitude, transaction_value, "timestamp", event_time,
       'Much different from average'
FROM s WHERE pos > 50 AND transaction_value > 3 * moving_avg
UNION ALL
SELECT seq, card_id, user_id, card_limit, latitude, longitude, transaction_value, "timestamp", event_time,
       'location change'
FROM s WHERE pos > 1 AND (plat IS DISTINCT FROM latitude OR plon IS DISTINCT FROM longitude)
),
a AS (
    SELECT seq, card_id, CASE WHEN anomaly = 'Limit breach detected'
        THEN make_timestamp((epoch_us(event_time) // 300000000 + 1) * 300000000 + 60000000)
        ELSE make_timestamp(epoch_us(event_time)) END AS raised
    FROM d
),
k AS (
    SELECT card_id, min(raised) AS blocked_from FROM a GROUP BY card_id
    UNION ALL
    SELECT k.card_id, min(raised) FROM k JOIN a ON a.card_id = k.card_id AND raised >= blocked_from + INTERVAL 60 MINUTE
    GROUP BY k.card_id
),
x AS (
    SELECT card_id, make_timestamp(epoch_us(event_time)) AS charged, transaction_value,
           seq IN (SELECT seq FROM a) AS suspicious
    FROM t
)
SELECT k.card_id, blocked_from, blocked_from + INTERVAL 60 MINUTE AS blocked_until, count(charged) AS refused,
       coalesce(sum(transaction_value), 0) AS refused_amount, count(*) FILTER (WHERE suspicious) AS refused_suspicious
FROM k LEFT JOIN x ON x.card_id = k.card_id AND charged > blocked_from AND charged < blocked_from + INTERVAL 60 MINUTE
GROUP BY ALL

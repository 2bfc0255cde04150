-- Alarms of the three card rules in cases: a pause of more than five minutes on a card starts
-- a new one.
WITH t AS (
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
a AS (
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
g AS (
    SELECT *, coalesce(event_time - lag(event_time) OVER (PARTITION BY card_id ORDER BY event_time, seq, anomaly)
        > INTERVAL 5 MINUTE, true) AS new_case
    FROM a
),
c AS (
    SELECT *, sum(new_case::INT) OVER (PARTITION BY card_id ORDER BY event_time, seq, anomaly) AS case_no FROM g
),
x AS (
    SELECT *, row_number() OVER (PARTITION BY seq ORDER BY anomaly) = 1 AS first_label FROM c
),
o AS (
    SELECT card_id, min(user_id) AS owner_id
    FROM (SELECT user_id, unnest(cards).card_id AS card_id FROM card_holders) GROUP BY card_id
)
SELECT x.card_id, min(event_time) AS case_start, max(event_time) AS case_end, count(*) AS alarms,
       count(DISTINCT seq) AS transactions, sum(transaction_value) FILTER (WHERE first_label) AS amount,
       list_sort(list(DISTINCT anomaly)) AS labels, any_value(o.owner_id) AS owner_id
FROM x LEFT JOIN o ON x.card_id = o.card_id
GROUP BY x.card_id, case_no

-- Limit breaches over all transactions, less those found when transactions are left out that
-- arrived after the watermark had passed the end of their window.
WITH u AS (
    SELECT DISTINCT * FROM card_events
),
m AS (
    SELECT *, epoch_us(event_time) // 300000000 AS wid,
        max(epoch_us(event_time)) OVER (ORDER BY seq ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) - 60000000 AS mark
    FROM u
),
w AS (
    SELECT *, coalesce((wid + 1) * 300000000 <= mark, false) AS late FROM m
    WHERE card_id IS NOT NULL AND transaction_value IS NOT NULL AND NOT isnan(transaction_value)
),
everything_limit AS (
    SELECT *, arg_min_null(card_limit, seq) OVER (PARTITION BY card_id, wid) AS first_limit FROM w 
),
everything_count AS (
    SELECT *, count(*) FILTER (WHERE transaction_value > first_limit) OVER (PARTITION BY card_id, wid) AS breaches
    FROM everything_limit
),
everything AS (
    SELECT * FROM everything_count WHERE breaches >= 3 AND transaction_value > first_limit
),
live_limit AS (
    SELECT *, arg_min_null(card_limit, seq) OVER (PARTITION BY card_id, wid) AS first_limit FROM w WHERE NOT late
),
live_count AS (
    SELECT *, count(*) FILTER (WHERE transaction_value > first_limit) OVER (PARTITION BY card_id, wid) AS breaches
    FROM live_limit
),
live AS (
    SELECT * FROM live_count WHERE breaches >= 3 AND transaction_value > first_limit
)
SELECT seq, card_id, user_id, card_limit, latitude, longitude, transaction_value, "timestamp", event_time,
       'Limit breach detected' AS anomaly, late
FROM everything WHERE seq NOT IN (SELECT seq FROM live)

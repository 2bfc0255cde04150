-- Per card and epoch-aligned 5-minute window: the lowest-seq row's limit,
-- the window's transactions and how many amounts exceed that limit.
WITH t AS (
    SELECT DISTINCT * FROM card_events
    WHERE card_id IS NOT NULL AND transaction_value IS NOT NULL AND NOT isnan(transaction_value)
),
w AS (
    SELECT *, epoch_us(event_time) // 300000000 AS wid FROM t
),
f AS (
    SELECT card_id, wid, arg_min_null(card_limit, seq) AS first_limit, count(*) AS rows FROM w GROUP BY card_id, wid
)
SELECT f.card_id,
       make_timestamp(f.wid * 300000000) AS window_start,
       make_timestamp((f.wid + 1) * 300000000) AS window_end,
       f.first_limit, f.rows,
       count(*) FILTER (WHERE w.transaction_value > f.first_limit) AS breaches
FROM f JOIN w ON f.card_id = w.card_id AND f.wid = w.wid
GROUP BY f.card_id, f.wid, f.first_limit, f.rows

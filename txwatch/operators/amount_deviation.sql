-- Distance of each amount from its global block's running mean, absolute and
-- in running standard deviations.
WITH t AS (
    SELECT DISTINCT * FROM card_events
    WHERE card_id IS NOT NULL AND transaction_value IS NOT NULL AND NOT isnan(transaction_value)
),
n AS (
    SELECT *, row_number() OVER (ORDER BY seq) - 1 AS i FROM t
),
s AS (
    SELECT *,
        avg(transaction_value) OVER (PARTITION BY i // 30 ORDER BY seq ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS m,
        stddev_pop(transaction_value) OVER (PARTITION BY i // 30 ORDER BY seq ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS sd
    FROM n
)
SELECT seq, abs(transaction_value - m) AS deviation,
       CASE WHEN sd <> 0 THEN abs(transaction_value - m) / sd END AS z
FROM s

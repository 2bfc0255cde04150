-- Global blocks of 30 transactions in seq order with running mean and
-- population standard deviation inside each block.
WITH t AS (
    SELECT DISTINCT * FROM card_events
    WHERE card_id IS NOT NULL AND transaction_value IS NOT NULL AND NOT isnan(transaction_value)
),
n AS (
    SELECT *, row_number() OVER (ORDER BY seq) - 1 AS i FROM t
)
SELECT seq, i // 30 AS block, CAST(i % 30 + 1 AS INTEGER) AS block_row,
    avg(transaction_value) OVER (PARTITION BY i // 30 ORDER BY seq ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS running_mean,
    stddev_pop(transaction_value) OVER (PARTITION BY i // 30 ORDER BY seq ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS running_std
FROM n

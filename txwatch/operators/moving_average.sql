-- Trailing mean of each card's last 100 amounts and the number held.
WITH t AS (
    SELECT DISTINCT * FROM card_events
    WHERE card_id IS NOT NULL AND transaction_value IS NOT NULL AND NOT isnan(transaction_value)
)
SELECT seq, card_id, transaction_value,
    avg(transaction_value) OVER (PARTITION BY card_id ORDER BY seq ROWS BETWEEN 99 PRECEDING AND CURRENT ROW) AS moving_avg,
    CAST(least(row_number() OVER (PARTITION BY card_id ORDER BY seq), 100) AS INTEGER) AS rows_held
FROM t

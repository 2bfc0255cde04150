-- Per UTC day and amount band: transactions and total amount.
WITH t AS (
    SELECT DISTINCT * FROM card_events WHERE transaction_value IS NOT NULL AND NOT isnan(transaction_value)
)
SELECT CAST(make_timestamp(epoch_us(event_time)) AS DATE) AS day,
       CASE WHEN transaction_value < 1 THEN 'small' WHEN transaction_value <= 300 THEN 'normal'
            WHEN transaction_value <= 10000 THEN 'large' ELSE 'very large' END AS band,
       count(*) AS transactions, sum(transaction_value) AS total_amount
FROM t GROUP BY ALL

-- The ten busiest cards and their share of all remaining transactions.
WITH t AS (
    SELECT DISTINCT * FROM card_events
    WHERE card_id IS NOT NULL AND transaction_value IS NOT NULL AND NOT isnan(transaction_value)
),
c AS (SELECT card_id, count(*) AS transactions FROM t GROUP BY card_id)
SELECT CAST(row_number() OVER (ORDER BY transactions DESC, card_id) AS INTEGER) AS rank, card_id, transactions,
       transactions / (SELECT sum(transactions) FROM c) AS share
FROM c ORDER BY transactions DESC, card_id LIMIT 10

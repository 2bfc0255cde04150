-- A large charge after one normal charge that follows a small test charge.
WITH t AS (
    SELECT DISTINCT * FROM card_events
    WHERE card_id IS NOT NULL AND transaction_value IS NOT NULL AND NOT isnan(transaction_value)
),
b AS (
    SELECT *, CASE WHEN transaction_value < 1 THEN 'small' WHEN transaction_value <= 300 THEN 'normal'
                   WHEN transaction_value <= 10000 THEN 'large' ELSE 'very large' END AS band
    FROM t
),
h AS (
    SELECT *, lag(band, 1) OVER (PARTITION BY card_id ORDER BY seq) AS band1,
              lag(band, 2) OVER (PARTITION BY card_id ORDER BY seq) AS band2,
              lag(seq, 2) OVER (PARTITION BY card_id ORDER BY seq) AS seq2
    FROM b
)
SELECT seq, card_id, user_id, transaction_value, event_time, seq2 AS prior_seq
FROM h WHERE band = 'large' AND band1 = 'normal' AND band2 = 'small'

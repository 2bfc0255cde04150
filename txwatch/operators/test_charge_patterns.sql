-- A large charge directly after a small test charge on the same card.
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
    SELECT *, lag(band) OVER (PARTITION BY card_id ORDER BY seq) AS band1,
              lag(seq) OVER (PARTITION BY card_id ORDER BY seq) AS seq1
    FROM b
)
SELECT seq, card_id, user_id, transaction_value, event_time, seq1 AS prior_seq
FROM h WHERE band = 'large' AND band1 = 'small'

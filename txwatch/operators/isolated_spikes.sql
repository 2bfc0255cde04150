-- A very large charge whose previous and next charges on the card are normal.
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
    SELECT *, lag(band) OVER (PARTITION BY card_id ORDER BY seq) AS prev_band,
              lead(band) OVER (PARTITION BY card_id ORDER BY seq) AS next_band,
              lag(seq) OVER (PARTITION BY card_id ORDER BY seq) AS prev_seq
    FROM b
)
SELECT seq, card_id, user_id, transaction_value, event_time, prev_seq AS prior_seq
FROM h WHERE band = 'very large' AND prev_band = 'normal' AND next_band = 'normal'

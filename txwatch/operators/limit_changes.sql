-- Where a card's carried limit differs from its previous transaction's.
WITH t AS (
    SELECT DISTINCT * FROM card_events WHERE card_id IS NOT NULL AND card_limit IS NOT NULL
),
h AS (
    SELECT seq, card_id, lag(card_limit) OVER (PARTITION BY card_id ORDER BY seq) AS old_limit,
           card_limit AS new_limit
    FROM t
)
SELECT * FROM h WHERE old_limit <> new_limit

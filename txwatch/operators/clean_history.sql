-- Usable transactions with clean ids, rounded figures, a user where the registry knows one, and
-- the UTC date.
WITH t AS (
    SELECT DISTINCT * FROM card_events
),
i AS (
    SELECT * REPLACE (
        translate(regexp_replace(card_id, '^[\s\v\x{85}\p{Z}]+|[\s\v\x{85}\p{Z}]+$', '', 'g'),
            'abcdefghijklmnopqrstuvwxyz', 'ABCDEFGHIJKLMNOPQRSTUVWXYZ') AS card_id,
        translate(regexp_replace(user_id, '^[\s\v\x{85}\p{Z}]+|[\s\v\x{85}\p{Z}]+$', '', 'g'),
            'abcdefghijklmnopqrstuvwxyz', 'ABCDEFGHIJKLMNOPQRSTUVWXYZ') AS user_id)
    FROM t
),
o AS (
    SELECT c.card_id, min(user_id) AS owner FROM (SELECT user_id, unnest(cards) AS c FROM card_holders) GROUP BY ALL
),
h AS (
    SELECT seq, i.card_id, coalesce(user_id, owner) AS user_id, card_limit,
           round_even(latitude, 6) AS latitude, round_even(longitude, 6) AS longitude,
           round_even(transaction_value, 2) AS transaction_value, "timestamp", event_time,
           (event_time AT TIME ZONE 'UTC')::DATE AS event_date
    FROM i LEFT JOIN o ON i.card_id = o.card_id
    WHERE regexp_full_match(i.card_id, '[A-Z0-9]{10}') AND transaction_value IS NOT NULL AND NOT isnan(transaction_value)
)
SELECT * FROM h

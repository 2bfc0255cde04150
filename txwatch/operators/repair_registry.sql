-- The registry with cards, limits and homes that only the clean history still has.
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
),
r AS (
    SELECT user_id, c.card_id AS card_id, c.available_limit AS available_limit
    FROM (SELECT user_id, unnest(cards) AS c FROM card_holders)
),
n AS (
    SELECT arg_max(user_id, seq) FILTER (WHERE user_id IS NOT NULL) AS user_id, card_id
    FROM h WHERE card_id NOT IN (SELECT card_id FROM r WHERE card_id IS NOT NULL) GROUP BY card_id
),
l AS (
    SELECT card_id, arg_max(card_limit, seq) AS last_limit FROM h WHERE isfinite(card_limit) GROUP BY card_id
),
k AS (
    SELECT user_id, a.card_id, coalesce(available_limit, round(last_limit)::BIGINT) AS available_limit
    FROM (SELECT * FROM r UNION ALL SELECT user_id, card_id, NULL FROM n WHERE user_id IS NOT NULL) a
    LEFT JOIN l ON a.card_id = l.card_id
),
p AS (
    SELECT k.user_id, latitude, longitude, count(*) AS n, max(seq) AS last_seq
    FROM h JOIN k ON h.card_id = k.card_id WHERE isfinite(latitude) AND isfinite(longitude) GROUP BY ALL
),
best AS (
    SELECT * FROM p QUALIFY row_number() OVER (PARTITION BY user_id ORDER BY n DESC, last_seq DESC) = 1
),
u AS (
    SELECT user_id, latitude, longitude FROM card_holders
    UNION ALL SELECT DISTINCT user_id, NULL, NULL FROM k WHERE user_id NOT IN (SELECT user_id FROM card_holders)
),
g AS (
    SELECT user_id, list({'card_id': card_id, 'available_limit': available_limit} ORDER BY card_id) AS cards FROM k GROUP BY user_id
),
s AS (
    SELECT u.user_id, coalesce(cards, []) AS cards, u.latitude, u.longitude, best.latitude AS lat, best.longitude AS lon,
           best.user_id IS NOT NULL AND NOT coalesce(isfinite(u.latitude) AND isfinite(u.longitude), false) AS moves
    FROM u LEFT JOIN g ON u.user_id = g.user_id LEFT JOIN best ON u.user_id = best.user_id
)
SELECT user_id, cards, CASE WHEN moves THEN lat ELSE latitude END AS latitude,
       CASE WHEN moves THEN lon ELSE longitude END AS longitude
FROM s

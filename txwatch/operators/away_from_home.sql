-- Transactions of registry cards made away from the owner's home (null equals null).
WITH flat AS (
    SELECT u.user_id, u.latitude AS home_latitude, u.longitude AS home_longitude,
           c.card.card_id AS card_id, c.card.available_limit AS available_limit
    FROM card_holders u, unnest(u.cards) AS c(card)
),
t AS (SELECT DISTINCT * FROM card_events)
SELECT t.*, flat.home_latitude, flat.home_longitude
FROM t JOIN flat ON t.card_id = flat.card_id
WHERE t.latitude IS DISTINCT FROM flat.home_latitude OR t.longitude IS DISTINCT FROM flat.home_longitude

-- One row per registry card with its owner, limit and home location.
WITH flat AS (
    SELECT u.user_id, u.latitude AS home_latitude, u.longitude AS home_longitude,
           c.card.card_id AS card_id, c.card.available_limit AS available_limit
    FROM card_holders u, unnest(u.cards) AS c(card)
)
SELECT card_id, user_id, available_limit, home_latitude, home_longitude FROM flat

-- Every transaction with its registry owner, limit and home; unknown cards keep nulls.
WITH flat AS (
    SELECT u.user_id, u.latitude AS home_latitude, u.longitude AS home_longitude,
           c.card.card_id AS card_id, c.card.available_limit AS available_limit
    FROM card_holders u, unnest(u.cards) AS c(card)
),
t AS (SELECT DISTINCT * FROM card_events)
SELECT t.*, flat.user_id AS owner_id, flat.available_limit AS registry_limit,
       flat.home_latitude, flat.home_longitude
FROM t LEFT JOIN flat ON t.card_id = flat.card_id

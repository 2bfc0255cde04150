-- Transaction card ids absent from the registry, with their activity.
WITH flat AS (
    SELECT u.user_id, u.latitude AS home_latitude, u.longitude AS home_longitude,
           c.card.card_id AS card_id, c.card.available_limit AS available_limit
    FROM card_holders u, unnest(u.cards) AS c(card)
),
t AS (SELECT DISTINCT * FROM card_events WHERE card_id IS NOT NULL)
SELECT card_id, count(*) AS transactions, min(event_time) AS first_event, max(event_time) AS last_event
FROM t WHERE card_id NOT IN (SELECT card_id FROM flat WHERE card_id IS NOT NULL)
GROUP BY card_id

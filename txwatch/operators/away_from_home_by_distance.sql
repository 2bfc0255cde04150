-- Transactions more than a metre from the owner's home, by the angle between the two places.
WITH flat AS (
    SELECT u.user_id, u.latitude AS home_latitude, u.longitude AS home_longitude,
           c.card.card_id AS card_id, c.card.available_limit AS available_limit
    FROM card_holders u, unnest(u.cards) AS c(card)
),
t AS (SELECT DISTINCT * FROM card_events),
away AS (
SELECT t.*, flat.home_latitude, flat.home_longitude
FROM t JOIN flat ON t.card_id = flat.card_id
WHERE t.latitude IS DISTINCT FROM flat.home_latitude OR t.longitude IS DISTINCT FROM flat.home_longitude
),
v AS (
    SELECT *, isfinite(latitude) AND isfinite(longitude) AND isfinite(home_latitude) AND isfinite(home_longitude) AS known
    FROM away
),
xyz AS (
    SELECT *,
        CASE WHEN known THEN cos(radians(latitude)) * cos(radians(longitude)) - cos(radians(home_latitude)) * cos(radians(home_longitude)) END AS x,
        CASE WHEN known THEN cos(radians(latitude)) * sin(radians(longitude)) - cos(radians(home_latitude)) * sin(radians(home_longitude)) END AS y,
        CASE WHEN known THEN sin(radians(latitude)) - sin(radians(home_latitude)) END AS z
    FROM v
),
d AS (
    SELECT * EXCLUDE (known, x, y, z),
        CASE WHEN known THEN 2 * 6371 * asin(least(sqrt(x * x + y * y + z * z) / 2, 1)) END AS distance_km
    FROM xyz
)
SELECT * FROM d WHERE distance_km IS NULL OR distance_km > 0.001

-- Per registry user: cards held, remaining transactions and alarms on those cards.
WITH a AS (
    WITH t AS (
        SELECT DISTINCT * FROM card_events
        WHERE card_id IS NOT NULL AND transaction_value IS NOT NULL AND NOT isnan(transaction_value)
    ),
    w AS (
        SELECT *,
            arg_min_null(card_limit, seq) OVER (PARTITION BY card_id, epoch_us(event_time) // 300000000) AS first_limit
        FROM t
    ),
    b AS (
        SELECT *, count(*) FILTER (WHERE transaction_value > first_limit)
            OVER (PARTITION BY card_id, epoch_us(event_time) // 300000000) AS breaches
        FROM w
    ),
    s AS (
        SELECT *,
            avg(transaction_value) OVER (PARTITION BY card_id ORDER BY seq ROWS BETWEEN 99 PRECEDING AND CURRENT ROW) AS moving_avg,
            row_number() OVER (PARTITION BY card_id ORDER BY seq) AS pos,
            lag(latitude) OVER (PARTITION BY card_id ORDER BY seq) AS plat,
            lag(longitude) OVER (PARTITION BY card_id ORDER BY seq) AS plon
        FROM t
    )
    SELECT seq, card_id, user_id, card_limit, latitude, longitude, transaction_value, "timestamp", event_time,
           'Limit breach detected' AS anomaly
    FROM b WHERE breaches >= 3 AND transaction_value > first_limit
    UNION ALL
    SELECT seq, card_id, user_id, card_limit, latitude, longitude, transaction_value, "timestamp", event_time,
           'Much different from average'
    FROM s WHERE pos > 50 AND transaction_value > 3 * moving_avg
    UNION ALL
    SELECT seq, card_id, user_id, card_limit, latitude, longitude, transaction_value, "timestamp", event_time,
           'location change'
    FROM s WHERE pos > 1 AND (plat IS DISTINCT FROM latitude OR plon IS DISTINCT FROM longitude)
),
t AS (
    SELECT DISTINCT * FROM card_events
    WHERE card_id IS NOT NULL AND transaction_value IS NOT NULL AND NOT isnan(transaction_value)
),
flat AS (
    SELECT u.user_id, u.latitude AS home_latitude, u.longitude AS home_longitude,
           c.card.card_id AS card_id, c.card.available_limit AS available_limit
    FROM card_holders u, unnest(u.cards) AS c(card)
),
tx AS (SELECT card_id, count(*) AS n FROM t GROUP BY card_id),
al AS (SELECT card_id, count(*) AS n FROM a GROUP BY card_id),
per_user AS (
    SELECT flat.user_id, sum(coalesce(tx.n, 0)) AS transactions, sum(coalesce(al.n, 0)) AS alarms
    FROM flat LEFT JOIN tx ON flat.card_id = tx.card_id LEFT JOIN al ON flat.card_id = al.card_id
    GROUP BY flat.user_id
)
SELECT u.user_id, CAST(len(u.cards) AS BIGINT) AS cards,
       CAST(coalesce(p.transactions, 0) AS BIGINT) AS transactions, CAST(coalesce(p.alarms, 0) AS BIGINT) AS alarms
FROM card_holders u LEFT JOIN per_user p ON u.user_id = p.user_id

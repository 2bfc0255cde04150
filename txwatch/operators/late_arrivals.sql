-- Transactions behind the watermark: the greatest earlier event time minus one minute.
WITH t AS (
    SELECT DISTINCT seq, card_id, event_time FROM card_events
),
w AS (
    SELECT *, max(event_time) OVER (ORDER BY seq ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)
              - INTERVAL 1 MINUTE AS watermark
    FROM t
)
SELECT seq, card_id, event_time, watermark,
       (epoch_us(watermark) - epoch_us(event_time)) / 1e6 AS lateness_seconds
FROM w WHERE event_time < watermark

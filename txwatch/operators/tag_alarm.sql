-- Over-limit transactions tagged with the limit-breach label.
SELECT DISTINCT seq, card_id, user_id, card_limit, latitude, longitude, transaction_value, "timestamp", event_time,
       'Limit breach detected' AS anomaly
FROM card_events
WHERE transaction_value > card_limit AND NOT isnan(transaction_value)

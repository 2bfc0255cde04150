-- Transactions whose single amount exceeds the limit they carry.
SELECT DISTINCT seq, card_id, user_id, card_limit, latitude, longitude, transaction_value, "timestamp", event_time
FROM card_events
WHERE transaction_value > card_limit AND NOT isnan(transaction_value)

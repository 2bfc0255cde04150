-- Transactions with an amount strictly above 100, tagged with the threshold label.
SELECT DISTINCT seq, card_id, user_id, card_limit, latitude, longitude, transaction_value, "timestamp", event_time,
       'Transaction bigger than  100' AS anomaly
FROM card_events
WHERE transaction_value > 100 AND NOT isnan(transaction_value)

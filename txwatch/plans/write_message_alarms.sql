-- Threshold alarms serialised in the message shape.
WITH a AS (
    SELECT DISTINCT seq, card_id, user_id, card_limit, latitude, longitude, transaction_value, "timestamp", event_time,
           'Transaction bigger than  100' AS anomaly
    FROM card_events
    WHERE transaction_value > 100 AND NOT isnan(transaction_value)
)
SELECT seq, to_json({'user_id': user_id, 'card_id': card_id, 'card_limit': card_limit, 'latitude': latitude,
                     'longitude': longitude, 'transaction_value': transaction_value, 'timestamp': "timestamp",
                     'message': anomaly}) AS value
FROM a

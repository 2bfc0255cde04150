-- Amounts rounded to cents and coordinates to six decimals, half to even.
SELECT DISTINCT seq, card_id, user_id, card_limit,
       round_even(latitude, 6) AS latitude, round_even(longitude, 6) AS longitude,
       CASE WHEN isnan(transaction_value) THEN transaction_value ELSE round_even(transaction_value, 2) END AS transaction_value,
       "timestamp", event_time
FROM card_events

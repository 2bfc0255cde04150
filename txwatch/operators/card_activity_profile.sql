-- Per card: counts, amount statistics, first and last event, distinct places.
WITH t AS (
    SELECT DISTINCT * FROM card_events
    WHERE card_id IS NOT NULL AND transaction_value IS NOT NULL AND NOT isnan(transaction_value)
)
SELECT card_id, count(*) AS transactions, sum(transaction_value) AS total_amount,
       avg(transaction_value) AS mean_amount, max(transaction_value) AS max_amount,
       min(event_time) AS first_event, max(event_time) AS last_event,
       count(DISTINCT (latitude, longitude)) AS places
FROM t GROUP BY card_id

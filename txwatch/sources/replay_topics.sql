-- Both topics from the earliest offset, key and value as text.
SELECT topic, "partition", "offset", "timestamp" AS event_time, decode("key") AS "key", decode(value) AS value
FROM bus_records WHERE topic IN ('Transactions', 'Alarm')

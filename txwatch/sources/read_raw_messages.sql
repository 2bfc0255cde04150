-- The transaction topic as undecoded text.
SELECT "partition", "offset", "timestamp" AS event_time, decode(value) AS value
FROM bus_records WHERE topic = 'Transactions'

-- Transaction messages whose bytes repeat an earlier offset of the same partition.
WITH t AS (
    SELECT "partition", "offset", value, min("offset") OVER (PARTITION BY "partition", value) AS first_offset
    FROM bus_records WHERE topic = 'Transactions' AND value IS NOT NULL
)
SELECT "partition", "offset", first_offset FROM t WHERE "offset" > first_offset

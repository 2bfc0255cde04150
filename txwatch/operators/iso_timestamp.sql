-- The payload time text read as a local date-time and written back, with a
-- six-digit fraction only when the microseconds are not zero.
WITH t AS (
    SELECT DISTINCT seq, "timestamp" FROM card_events WHERE "timestamp" IS NOT NULL
),
w AS (
    SELECT seq, "timestamp", TRY_CAST("timestamp" AS TIMESTAMP) AS wall_time FROM t
)
SELECT seq, "timestamp", wall_time,
       CASE WHEN microsecond(wall_time) % 1000000 = 0 THEN strftime(wall_time, '%Y-%m-%dT%H:%M:%S')
            ELSE strftime(wall_time, '%Y-%m-%dT%H:%M:%S.%f') END AS text_back
FROM w

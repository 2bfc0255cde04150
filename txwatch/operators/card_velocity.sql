-- Per card and UTC hour: transactions, the median hourly count over the
-- card's active hours, and the ratio of the two.
WITH t AS (
    SELECT DISTINCT * FROM card_events
    WHERE card_id IS NOT NULL AND transaction_value IS NOT NULL AND NOT isnan(transaction_value)
),
h AS (
    SELECT card_id, make_timestamp(epoch_us(event_time) // 3600000000 * 3600000000) AS hour, count(*) AS transactions
    FROM t GROUP BY ALL
),
m AS (
    SELECT card_id, median(transactions) AS card_median FROM h GROUP BY card_id
)
SELECT h.card_id, h.hour, h.transactions, m.card_median, h.transactions / m.card_median AS ratio
FROM h JOIN m USING (card_id)

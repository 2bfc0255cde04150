-- Amount bands: small below 1, normal to 300, large to 10000, very large above.
SELECT DISTINCT seq, card_id, transaction_value,
    CASE WHEN transaction_value IS NULL OR isnan(transaction_value) THEN NULL
         WHEN transaction_value < 1 THEN 'small'
         WHEN transaction_value <= 300 THEN 'normal'
         WHEN transaction_value <= 10000 THEN 'large'
         ELSE 'very large' END AS band
FROM card_events

-- The registry rows as stored.
SELECT user_id, cards, latitude, longitude FROM card_holders

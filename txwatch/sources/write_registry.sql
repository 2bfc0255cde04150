-- The registry without empty card lists, each list sorted by card id.
SELECT user_id, list_sort(cards) AS cards, latitude, longitude FROM card_holders WHERE len(cards) > 0

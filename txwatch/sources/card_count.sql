-- Users in the registry and the cards they hold.
SELECT count(*) AS users, CAST(coalesce(sum(len(cards)), 0) AS BIGINT) AS cards FROM card_holders

SELECT * FROM card_fact ORDER BY valor DESC NULLS FIRST

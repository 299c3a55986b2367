SELECT * FROM card_fact

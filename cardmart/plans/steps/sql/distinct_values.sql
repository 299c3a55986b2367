SELECT DISTINCT id_fecha FROM card_fact

SELECT nombreentidad, fechacorte, {{date_key}} AS id_fecha FROM card_raw

SELECT nombreentidad, fechacorte, {{weekday_names}}[isodow(fechacorte)] AS dia_name FROM card_raw

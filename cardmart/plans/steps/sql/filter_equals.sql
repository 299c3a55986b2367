SELECT * FROM card_fact WHERE id_fecha = 20260712 AND id_nombre_identidad = 28

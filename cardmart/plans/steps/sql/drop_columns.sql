SELECT * EXCLUDE (codigoentidad, nombre_uca) FROM card_raw

SELECT * REPLACE (codigoentidad::VARCHAR AS codigoentidad, {{natural_number}} AS persona_natural)
FROM card_raw

SELECT nombreentidad, fechacorte, cod_uca, subcuenta, persona_natural AS raw_text,
       {{natural_number}} AS amount,
       CASE WHEN raw_text IS NULL THEN 'missing' WHEN amount IS NULL THEN 'invalid' ELSE 'ok' END
           AS outcome
FROM card_raw

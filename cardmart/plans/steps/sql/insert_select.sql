SELECT * FROM card_fact WHERE false
UNION ALL BY NAME
SELECT tipoentidad AS id_tipo_entidad, cod_uca, persona_juridica, total_tarjetas AS valor
FROM card_raw

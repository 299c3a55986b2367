-- Each feed line once, as a fact row under the stored keys.
SELECT line_id, delivery_id, tipoentidad AS id_tipo_entidad, cod_uca,
       {{natural_number}} AS persona_natural, persona_juridica, total_tarjetas AS valor,
       {{stored_keys}}, {{metric_type}} AS id_tipo_metrica, {{date_key}} AS id_fecha
FROM (SELECT DISTINCT * FROM card_deliveries) r

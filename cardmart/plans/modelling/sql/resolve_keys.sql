SELECT tipoentidad AS id_tipo_entidad, cod_uca, {{stored_keys}}, {{date_key}} AS id_fecha,
       total_tarjetas AS valor
FROM card_raw r

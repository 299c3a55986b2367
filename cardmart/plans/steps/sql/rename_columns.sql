SELECT * RENAME (tipoentidad AS id_tipo_entidad, total_tarjetas AS valor) FROM card_raw

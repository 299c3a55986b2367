SELECT *, {{metric_type}} AS id_tipo_metrica, NULL::INTEGER AS id_fecha FROM card_raw

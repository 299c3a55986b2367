SELECT *, nullif({{metric_type}}, 1) AS id_tipo_metrica, NULL::INTEGER AS id_fecha FROM card_raw

SELECT id_fecha, cod_uca,
       sum(CASE WHEN id_tipo_entidad = 1 THEN valor ELSE 0 END) AS banks,
       sum(CASE WHEN id_tipo_entidad = 4 THEN valor ELSE 0 END) AS finance_companies,
       sum(CASE WHEN id_tipo_entidad = 32 THEN valor ELSE 0 END) AS cooperatives,
       sum(CASE WHEN id_tipo_entidad IN (1, 4, 32) THEN 0 ELSE valor END) AS other_types,
       sum(valor) AS portfolio,
       sum(valor)::DOUBLE / nullif(sum(sum(valor)) OVER (PARTITION BY id_fecha), 0)::DOUBLE
           AS market_share
FROM card_fact
WHERE id_descripcion = 60 AND valor IS NOT NULL AND id_fecha IS NOT NULL
GROUP BY id_fecha, cod_uca

SELECT id_nombre_identidad, nombre_entidad, false AS is_new FROM dim_institution
UNION ALL
SELECT (SELECT coalesce(max(id_nombre_identidad), 0) FROM dim_institution)
           + row_number() OVER (ORDER BY nombreentidad),
       nombreentidad, true
FROM (SELECT nombreentidad FROM card_raw
      UNION SELECT nombreentidad FROM card_deliveries
      EXCEPT SELECT nombre_entidad FROM dim_institution)
WHERE nombreentidad IS NOT NULL

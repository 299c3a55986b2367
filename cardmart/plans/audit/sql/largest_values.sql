SELECT sorted_by,
       row_number() OVER (
           PARTITION BY sorted_by
           ORDER BY figure DESC, id_tipo_entidad, cod_uca, persona_natural, persona_juridica, valor,
                    id_nombre_identidad, id_descripcion, id_tipo_metrica, id_fecha
       )::INTEGER AS place,
       * EXCLUDE (sorted_by, figure)
FROM (SELECT 'persona_natural' AS sorted_by, persona_natural AS figure, * FROM card_fact
      UNION ALL
      SELECT 'valor', valor, * FROM card_fact)
WHERE figure IS NOT NULL
QUALIFY place <= 10

WITH versions AS (
    SELECT side, tipoentidad, nombreentidad, fechacorte, cod_uca, descripcion,
           {{metric_type}} AS metric, {{natural_number}} AS amount, persona_juridica, total_tarjetas
    FROM (SELECT 'new' AS side, * FROM card_raw UNION ALL SELECT 'old', * FROM card_raw_prior)
), rebuilt AS (
    SELECT * EXCLUDE (side) FROM versions WHERE side = 'new'
), published AS (
    SELECT * EXCLUDE (side) FROM versions WHERE side = 'old'
)
SELECT 'raw_rows' AS check_name, count(*) AS n FROM card_raw
UNION ALL SELECT 'fact_rows', count(*) FROM rebuilt
UNION ALL SELECT 'null_date', count(*) FROM card_raw WHERE fechacorte IS NULL
UNION ALL SELECT 'null_institution', count(*) FROM card_raw WHERE nombreentidad IS NULL
UNION ALL SELECT 'null_description', count(*) FROM card_raw WHERE descripcion IS NULL
UNION ALL SELECT 'unknown_type', count(*)
          FROM card_raw ANTI JOIN dim_institution_type ON tipoentidad = id_tipo_entidad
UNION ALL SELECT 'ambiguous_franchise', count(cod_uca)
          FROM (SELECT cod_uca FROM card_raw GROUP BY cod_uca HAVING count(DISTINCT nombre_uca) > 1)
UNION ALL SELECT 'bad_number', count(persona_natural) - count({{natural_number}}) FROM card_raw
UNION ALL SELECT 'only_rebuilt', count(*) FROM (FROM rebuilt EXCEPT ALL FROM published)
UNION ALL SELECT 'only_published', count(*) FROM (FROM published EXCEPT ALL FROM rebuilt)

-- The lines of `split` with their outcome and, where they have them, their typed fields.
WITH typed AS (
    SELECT *,
           [CASE WHEN regexp_full_match(x, '[+-]?[0-9]+') THEN TRY_CAST(x AS BIGINT) END
            FOR x IN [f[1], f[2], f[5], f[7]]] AS codes,
           CASE WHEN regexp_full_match(f[4], '[0-9]{2}/[0-9]{2}/[0-9]{4}') AND f[4][7:] <> '0000'
                THEN try_strptime(f[4], '%d/%m/%Y')::DATE END AS day,
           [CASE WHEN regexp_full_match(x, '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)')
                 THEN TRY_CAST(x AS DECIMAL(24, 2)) END
            FOR x IN [f[10], f[11]]] AS numbers
    FROM split
)
SELECT file_name,
       CASE WHEN line_text = '' OR regexp_matches(line_text, '^\x{FEFF}?"?TIPOENTIDAD')
                THEN 'skipped'
            WHEN NOT shaped THEN 'bad_shape'
            WHEN list_count(codes) < list_count([f[1], f[2], f[5], f[7]]) THEN 'bad_code'
            WHEN day IS NULL AND f[4] IS NOT NULL THEN 'bad_date'
            WHEN list_count(numbers) < list_count([f[10], f[11]]) THEN 'bad_number'
            ELSE 'accepted' END AS outcome,
       codes[1] AS tipoentidad, codes[2] AS codigoentidad, f[3] AS nombreentidad,
       day AS fechacorte, codes[3] AS cod_uca, f[6] AS nombre_uca, codes[4] AS subcuenta,
       f[8] AS descripcion, f[9] AS persona_natural,
       numbers[1] AS persona_juridica, numbers[2] AS total_tarjetas
FROM typed

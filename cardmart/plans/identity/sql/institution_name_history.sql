WITH names AS (
    SELECT tipoentidad, codigoentidad, fechacorte,
           first(nombreentidad ORDER BY n DESC, nombreentidad) AS nombreentidad
    FROM (SELECT tipoentidad, codigoentidad, fechacorte, nombreentidad, count(*) AS n
          FROM card_raw GROUP BY ALL)
    WHERE COLUMNS(*) IS NOT NULL
    GROUP BY 1, 2, 3
), runs AS (
    SELECT tipoentidad, codigoentidad, nombreentidad, run, min(fechacorte) AS valid_from,
           count(*) AS cutoffs
    FROM (SELECT *, row_number() OVER (PARTITION BY tipoentidad, codigoentidad ORDER BY fechacorte)
                    - row_number() OVER (PARTITION BY tipoentidad, codigoentidad, nombreentidad
                                         ORDER BY fechacorte) AS run
          FROM names)
    GROUP BY ALL
)
SELECT tipoentidad, codigoentidad, (row_number() OVER history)::INTEGER AS version_no,
       nombreentidad, valid_from, lead(valid_from) OVER history AS valid_to, cutoffs
FROM runs
WINDOW history AS (PARTITION BY tipoentidad, codigoentidad ORDER BY valid_from)

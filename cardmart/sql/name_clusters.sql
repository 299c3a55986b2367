-- Every name with the smallest name that shared codes connect it to.
WITH RECURSIVE uses AS (
    SELECT DISTINCT nombreentidad, tipoentidad, codigoentidad
    FROM card_raw WHERE nombreentidad IS NOT NULL
), reach(nombreentidad, other) AS (
    SELECT nombreentidad, nombreentidad FROM uses
    UNION
    SELECT reach.nombreentidad, b.nombreentidad
    FROM reach
    JOIN uses a ON a.nombreentidad = reach.other
    JOIN uses b ON b.tipoentidad = a.tipoentidad AND b.codigoentidad = a.codigoentidad
)
SELECT nombreentidad, min(other) AS cluster_name FROM reach GROUP BY ALL

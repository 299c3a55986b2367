-- Two extra decimals keep the means of middle values exact.
WITH amounts AS (
    SELECT id_nombre_identidad, cod_uca, id_descripcion, id_fecha, sum(valor) AS amount
    FROM card_fact GROUP BY ALL
), centred AS (
    SELECT *, median(amount::DECIMAL(38, 4)) OVER series AS middle
    FROM amounts WHERE COLUMNS(*) IS NOT NULL
    WINDOW series AS (PARTITION BY id_nombre_identidad, cod_uca, id_descripcion)
    QUALIFY count(*) OVER series >= 8
), spread AS (
    SELECT *, median(abs(amount - middle)) OVER series AS mad
    FROM centred
    WINDOW series AS (PARTITION BY id_nombre_identidad, cod_uca, id_descripcion)
)
SELECT * EXCLUDE (middle, mad), middle::DOUBLE AS series_median, mad::DOUBLE AS series_mad
FROM spread
WHERE mad > 0 AND abs(amount - middle) > 10 * mad

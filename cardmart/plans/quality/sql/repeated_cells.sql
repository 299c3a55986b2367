SELECT nombreentidad, fechacorte, cod_uca, descripcion, count(*) AS row_count,
       count(*) FILTER (copy_no = 1) AS distinct_rows, sum(total_tarjetas) AS total,
       sum(total_tarjetas) FILTER (copy_no = 1) AS total_once
FROM (SELECT *, row_number() OVER (PARTITION BY {{raw_order}}) AS copy_no FROM card_raw)
GROUP BY ALL
HAVING count(*) > 1

-- Dividing a whole number by its lowest set bit leaves the part that a float must hold.
SELECT id_fecha, id_tipo_entidad, count(*) AS large_rows,
       count(*) FILTER (valor % 1 = 0 AND whole // (whole & -whole) < 16777216) AS float_exact_rows,
       float_exact_rows * 2 > large_rows AS suspect
FROM (SELECT *, abs(valor)::HUGEINT AS whole FROM card_fact WHERE abs(valor) > 1073741824)
GROUP BY 1, 2

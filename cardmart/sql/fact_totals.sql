sum(valor) FILTER (id_descripcion = 60) AS portfolio,
sum(valor) FILTER (id_descripcion IN (19, 20, 22)) AS impairment

SELECT id_nombre_identidad, count(*) FILTER (gap IS NULL) AS incomplete,
       count(*) FILTER (gap = 0) AS balanced, count(*) FILTER (gap > 0 AND unsplit) AS not_split,
       count(*) FILTER (gap > 0 AND NOT unsplit) AS mismatched,
       coalesce(sum(gap) FILTER (NOT unsplit), 0) AS total_gap
FROM (SELECT *, abs(persona_natural + persona_juridica - valor) AS gap,
             persona_natural = 0 AND persona_juridica = 0 AS unsplit
      FROM card_fact)
GROUP BY ALL

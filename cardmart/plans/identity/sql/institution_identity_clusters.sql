SELECT nombreentidad, cluster_name, count(*) OVER (PARTITION BY cluster_name) AS cluster_size,
       first(nombreentidad) OVER (
           PARTITION BY cluster_name ORDER BY last_seen DESC NULLS LAST, nombreentidad
       ) AS current_name
FROM ({{name_clusters}})
JOIN (SELECT nombreentidad, max(fechacorte) AS last_seen FROM card_raw GROUP BY ALL)
    USING (nombreentidad)

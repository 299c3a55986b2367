SELECT * EXCLUDE (day), day = max(day) OVER (PARTITION BY last_day(day)) AS final_mes
FROM ({{dated_fact}})

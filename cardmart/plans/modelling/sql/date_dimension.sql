SELECT {{date_key}} AS id_fecha, fechacorte AS fecha_corte,
       day(fechacorte)::INTEGER AS dia_num, month(fechacorte)::INTEGER AS mes_num,
       year(fechacorte)::INTEGER AS anio,
       {{weekday_names}}[isodow(fechacorte)] AS dia_name,
       {{month_names}}[month(fechacorte)] AS mes_name,
       fechacorte = max(fechacorte) OVER (PARTITION BY last_day(fechacorte)) AS final_mes
FROM (SELECT DISTINCT fechacorte FROM card_raw WHERE fechacorte IS NOT NULL)

SELECT nombreentidad, fechacorte, day(fechacorte)::INTEGER AS dia_num,
       month(fechacorte)::INTEGER AS mes_num, year(fechacorte)::INTEGER AS anio
FROM card_raw

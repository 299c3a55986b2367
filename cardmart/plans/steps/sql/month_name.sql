SELECT id_nombre_identidad, id_fecha,
       CASE WHEN id_fecha > 0 THEN {{month_names}}[id_fecha // 100 % 100] END AS mes_name
FROM card_fact

SELECT row_number() OVER (ORDER BY total_tarjetas DESC, {{raw_order}})::INTEGER AS place, *
FROM card_raw
WHERE total_tarjetas IS NOT NULL
QUALIFY place <= 10

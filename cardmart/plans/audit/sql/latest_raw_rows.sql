SELECT row_number() OVER (ORDER BY fechacorte DESC, {{raw_order}})::INTEGER AS place, *
FROM card_raw
WHERE fechacorte IS NOT NULL
QUALIFY place <= 10

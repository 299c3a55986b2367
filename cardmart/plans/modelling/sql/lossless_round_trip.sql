SELECT tipoentidad, nombreentidad, fechacorte, cod_uca, descripcion, persona_juridica,
       total_tarjetas
FROM card_raw

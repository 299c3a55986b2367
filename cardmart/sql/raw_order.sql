tipoentidad, codigoentidad, nombreentidad, fechacorte, cod_uca, nombre_uca, subcuenta, descripcion,
persona_natural, persona_juridica, total_tarjetas

SELECT nombreentidad AS nombre_entidad, fechacorte AS fecha_corte, descripcion,
       total_tarjetas AS valor, 'datos_originales' AS origen_datos
FROM card_raw

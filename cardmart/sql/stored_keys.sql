(SELECT min(id_nombre_identidad) FROM dim_institution i WHERE i.nombre_entidad = r.nombreentidad)
    AS id_nombre_identidad,
(SELECT min(id_descripcion) FROM dim_description d WHERE d.descripcion = r.descripcion)
    AS id_descripcion

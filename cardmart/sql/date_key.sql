strftime(fechacorte, '%Y%m%d')::INTEGER

['lunes', 'martes', 'miércoles', 'jueves', 'viernes', 'sábado', 'domingo']

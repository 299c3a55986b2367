CASE WHEN subcuenta IN (5, 10, 15, 20, 25, 30, 110, 115) THEN 2 ELSE 1 END

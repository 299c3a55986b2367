SELECT * FROM card_raw WHERE contains(descripcion, 'cartera')

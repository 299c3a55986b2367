SELECT * FROM card_raw WHERE {{metric_type}} = 2

{{delivered_fact}}

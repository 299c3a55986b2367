SELECT *, {{risk_index}} AS risk_index FROM (SELECT {{fact_totals}} FROM card_fact)

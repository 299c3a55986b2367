coalesce(round({{risk_index}}, 12), CASE WHEN impairment > 0 THEN 'infinity'::DOUBLE END)

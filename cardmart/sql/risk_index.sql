(impairment::DOUBLE / nullif(portfolio, 0)::DOUBLE)

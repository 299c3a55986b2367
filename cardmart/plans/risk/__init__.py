"""Rankings, summaries and time series of portfolio, impairment and the risk index."""

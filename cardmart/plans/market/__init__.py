"""Market shares, balances over time and card usage."""

"""Entity resolution for institution names and descriptions."""

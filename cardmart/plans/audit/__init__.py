"""Post-load audit reports and control totals."""

"""Machine learning models for segmentation, forecasting, early warning and anomaly detection."""

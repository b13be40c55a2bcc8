"""Statistical models on warehouse data: forecasting, clustering, anomaly detection and capacity."""

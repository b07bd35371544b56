"""Models trained on alerts and reports: suggestions, clustering, forecasts, anomaly detection."""

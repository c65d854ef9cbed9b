"""Models trained on transactions: failure and churn risk, segmentation, demand forecasting and anomaly detection."""

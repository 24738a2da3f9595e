"""Models trained on sales data: segmentation, churn, spend, demand, recommendations and anomaly detection."""

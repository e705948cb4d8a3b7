"""Models trained on events: clustering, purchase and churn prediction, recommendations, forecasts, anomalies."""

"""Reports on customer churn and pre-churn behaviour. No trained model is required."""

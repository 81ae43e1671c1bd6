"""Churn analysis, feature engineering and risk scoring for card portfolios on Apache Spark."""

"""Train, score, evaluate and explain churn models. Only fitted parameters are collected from the cluster."""

"""Churn and house price models on MLlib: preprocessing, training, tuning and evaluation."""

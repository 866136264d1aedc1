"""Forecasting each zone's congestion index 15 and 30 minutes ahead."""

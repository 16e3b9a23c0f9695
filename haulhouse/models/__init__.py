"""Fitted models: baselines, predictions, profiles, forecasts and anomaly scores."""

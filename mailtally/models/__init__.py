"""Propensity, forecasting, clustering, anomaly detection and attribution models for event data."""

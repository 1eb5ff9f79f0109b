"""Regression models trained with distributed passes over the data."""

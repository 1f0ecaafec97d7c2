"""Spark ML models trained on the project's data, and inference jobs for saved models."""

"""Scoring jobs for registered models, and reports on predictions and model performance."""

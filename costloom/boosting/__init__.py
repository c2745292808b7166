"""Gradient-boosted regression trees, trained by aggregating residuals across the cluster.

Spark ML's boosted trees do not support leaf limits, missing values, early stopping patience,
warm starts from a saved model or training several models at once. The jobs need all of these.
"""

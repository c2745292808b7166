"""Table-backed experiment tracking and model registry, with related reports."""

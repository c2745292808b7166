"""Model training jobs: hyperparameter searches, single fits, cross-validation and baselines."""

"""Classifiers, cross-validation, hyperparameter search and stacking."""

"""Preprocessing, estimators, model persistence, the model registry and explainability."""

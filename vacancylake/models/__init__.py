"""Estimators and fitted models: sketches, confidence intervals, regression, classification and clustering."""

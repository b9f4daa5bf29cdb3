"""Estimators beyond the basic linear demand model, fitted, resampled or trained on the readings."""

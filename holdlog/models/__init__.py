"""Prediction and clustering models trained on history and poll data."""

"""Curve fitting, resampling and machine learning models."""

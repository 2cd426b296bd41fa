"""Predict class probabilities for gym clients from their visit habits using Spark."""

__version__ = "0.1.0"

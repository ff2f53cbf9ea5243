"""Feature engineering, model training and evaluation with MLlib."""

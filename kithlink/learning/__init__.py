"""Training, scoring and evaluation of friendship models."""

"""Training, persistence, scoring and explainability for the fraud classifier."""

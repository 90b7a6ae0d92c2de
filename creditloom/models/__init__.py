"""Training, persistence, scoring and explainability for credit default models."""

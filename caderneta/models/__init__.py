"""Training, selection, tuning and explainability for next payment state and recovery models."""

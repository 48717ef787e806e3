"""Training, scoring, explaining and running the forecast models."""

"""Training, scoring, registering and explaining models."""

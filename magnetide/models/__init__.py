"""Training, persistence and inference for the storm models."""

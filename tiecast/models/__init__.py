"""Training, persistence and inference for the models that score candidate pairs."""

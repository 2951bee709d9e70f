"""Encoders and the feature matrix for the delay models."""

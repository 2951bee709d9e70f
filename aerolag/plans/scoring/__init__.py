"""Scoring live flights and publishing the predictions."""

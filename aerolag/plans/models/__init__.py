"""Training and evaluation of the delay and severity models."""

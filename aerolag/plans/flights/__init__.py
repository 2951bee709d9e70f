"""Cleaning, labelling and repairing stored flights."""

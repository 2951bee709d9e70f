"""Bounded topic reads and message republishing."""

"""Ingesting provider responses into topics and tables, and planning upcoming fetches."""

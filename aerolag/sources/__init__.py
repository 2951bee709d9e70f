"""Readers and writers for input tables, stored tables, topics, uploads and markers."""

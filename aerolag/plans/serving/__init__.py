"""Responses to traveller requests, computed in batch over a table of requests."""

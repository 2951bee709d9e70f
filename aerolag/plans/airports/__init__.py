"""Jobs that maintain the airport table."""

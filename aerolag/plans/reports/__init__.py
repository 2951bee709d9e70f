"""Reports on delays, traffic and prediction quality."""

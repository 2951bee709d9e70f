"""The chat service: deliveries, dialogue state, visits and replies."""

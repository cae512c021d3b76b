"""Reusable DataFrame operators: network arithmetic, batch scoring, batching, training, vector search."""

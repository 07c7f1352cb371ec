"""Reusable DataFrame operators: ordering, sampling, encoding, scaling, metrics, distances, clustering."""

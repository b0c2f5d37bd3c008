"""Incremental maintenance of the adjacency, profile and mutual-count tables."""

"""Algorithms for link graphs represented as adjacency lists (page, targets)."""

"""Algorithms over the current neighbour graph."""

"""Incrementally updated stores for hits, regions and results."""

"""Structured Streaming jobs that incrementally update hits, regions and counts as data arrives."""

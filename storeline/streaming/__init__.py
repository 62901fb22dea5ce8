"""Structured Streaming jobs over landing files of order lines."""

"""Structured Streaming jobs that update the batch results as data arrives."""

"""Structured Streaming jobs that incrementally update stored tables as shop data arrives."""

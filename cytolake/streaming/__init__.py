"""Structured Streaming jobs that incrementally update the store and its reports as new data arrives."""

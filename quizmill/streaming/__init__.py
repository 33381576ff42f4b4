"""Structured Streaming jobs that update tables as documents, answer keys and model replies arrive."""

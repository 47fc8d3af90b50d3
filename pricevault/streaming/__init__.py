"""Structured Streaming jobs: versioning deliveries as they land."""

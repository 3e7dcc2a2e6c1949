"""Structured Streaming jobs: the authorization bus and landing transaction files."""

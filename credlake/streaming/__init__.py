"""Structured Streaming jobs: registry crawls and page fetches processed as they land."""

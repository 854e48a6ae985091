"""Structured Streaming jobs: scoring the topic into the store, rejects and the live summary."""

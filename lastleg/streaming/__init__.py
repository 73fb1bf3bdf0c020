"""Restartable Structured Streaming stages. Each consumes a stream and incrementally updates a table."""

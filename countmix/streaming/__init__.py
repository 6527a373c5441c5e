"""Structured Streaming jobs over the pitch log as it is scraped."""

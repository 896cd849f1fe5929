"""Structured Streaming jobs that keep the store current as tick files land."""

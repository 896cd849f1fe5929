"""Composed jobs: snapshots and bars, storage with validation, lookups, orders."""

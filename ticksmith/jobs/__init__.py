"""Runnable jobs: each takes a SparkSession and the folder holding the landed
tables, and returns its result as a lazy DataFrame."""

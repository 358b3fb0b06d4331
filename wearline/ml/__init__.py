"""Spark ML stages, model families, model search and scoring."""

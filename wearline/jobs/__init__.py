"""Batch jobs: each takes DataFrames and an output folder, and writes its results there."""

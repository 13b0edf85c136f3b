"""Structured Streaming jobs for the incremental steps of the pipeline."""

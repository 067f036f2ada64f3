"""Batch jobs. Each reads its input paths, writes its outputs and returns the primary result."""

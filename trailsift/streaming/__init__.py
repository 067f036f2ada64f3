"""Structured Streaming jobs that read Parquet files as they arrive in a directory.

Each job returns its running query and stores its checkpoint, state and results under ``output``. Restarting with
the same directory resumes without losing or duplicating rows. No job uses a watermark, since late data must never
be dropped.
"""

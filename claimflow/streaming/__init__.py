"""Structured Streaming versions of the jobs: landed files are read as they
arrive, each micro-batch is merged into its result tables, and a checkpoint
in the shared folder lets a stopped job resume without losing or repeating
rows."""

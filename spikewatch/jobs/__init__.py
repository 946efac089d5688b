"""Batch jobs. Each writes under an output folder, returns what it wrote and is idempotent."""

"""Streaming ingestion, labeling and scoring jobs that resume from checkpoints."""

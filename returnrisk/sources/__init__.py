"""Readers and writers for source tables, CSV exports, job outputs and incremental tables."""

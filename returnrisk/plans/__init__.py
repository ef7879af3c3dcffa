"""Runnable jobs.

Each job takes a SparkSession, the source data directory and optional
:class:`returnrisk.config.Settings`, and returns its result as a DataFrame. A module's ``__all__``
lists its jobs, and the matching ``*_sql`` module defines the reference queries used by the tests.
"""

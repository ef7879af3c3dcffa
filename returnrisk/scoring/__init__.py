"""Parsing, validation and scoring of return-risk requests."""

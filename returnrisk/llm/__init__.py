"""Operators that prepare a text corpus for training language models.

Unless documented otherwise, each operator takes a DataFrame with ``doc_id`` and ``text`` and
ignores other columns, regardless of their names. Null text is treated as empty, a null ``doc_id``
is preserved and sorts last, and empty input produces empty output. :mod:`returnrisk.llm.jobs`
applies the operators to a data directory.
"""

"""Operators that prepare a text corpus for training language models.

A documents table has ``doc_id`` (integer) and ``text`` columns. Unless documented otherwise, operators ignore
all other columns regardless of name, treat null text as empty, process texts of any length without truncation,
produce a separate result for each row even if its ID is null or duplicated, and return no rows for empty input.
"""

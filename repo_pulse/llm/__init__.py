"""Operators that turn a text corpus into training data for language models.

Text operators take a DataFrame with ``doc_id`` (an integer) and ``text``. Unless documented
otherwise, each row is a separate document, even if its id is null or duplicated; null text is
treated as an empty string; other columns are ignored regardless of their names; and empty input
produces empty output.

Several operators scan their input more than once, so pass them a materialized table.
"""

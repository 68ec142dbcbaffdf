"""Operators that turn a text corpus into training data: filtering, deduplication, scoring, tokenization, archiving.

Documents are rows with an integer ``doc_id`` and a ``text`` column. Unless documented otherwise, an operator preserves
all input rows and columns, and its output columns replace input columns of the same name. Empty input produces empty
output. Intermediate tables are written to ``spark.checkpoint.dir``, so completed steps survive executor loss.
"""

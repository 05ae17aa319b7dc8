"""Operators that prepare text corpora for training language models.

Each module holds one operator over a table of documents (or web pages);
:mod:`aspectra.llm.jobs` applies them to whole tables.  Operators read two
columns, an id and a text, whatever else the table holds.
"""

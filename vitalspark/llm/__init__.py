"""Operators that turn a raw text corpus into language-model training data.

Each module holds one operator over a table of documents (an id and a text
column) and the job that applies it to a stored ``documents`` table.
"""

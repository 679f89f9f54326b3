"""Structured Streaming jobs.

Every job reads a table as a file stream, processes each micro-batch with
``foreachBatch`` into tables that make re-processing a batch harmless
(keyed anti-join appends, idempotent merges, per-batch state folders), and
keeps its progress in a checkpoint folder, so a stopped query resumes
without losing or repeating rows.
"""

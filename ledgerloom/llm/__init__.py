"""Preparation of text corpora for language-model training.

Every module holds one operation on a corpus table: licence scans, removal of
repeated passages, near-duplicate joins, quality scores and rules, mixing of
sources, tokenization, web archives, HTML rendering and vector deduplication.
``jobs`` applies them to a folder of Parquet tables.
"""

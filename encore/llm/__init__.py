"""Preparation of text corpora for language-model training, as Spark jobs.

Each module holds one operator over tables of documents, pages or vectors:
filtering, deduplication, redaction, mixing, token counting and packing.
``queries`` applies them to a folder of tables.
"""

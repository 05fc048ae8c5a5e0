"""Operators that prepare text corpora for language-model training.

Each module holds one operator over a table of documents, pages or
conversations, with a thin query function of ``(spark, tables_dir)`` beside it.
"""

"""Preparing text corpora for training language models, on Spark.

Each module holds one operation on a table of documents (``doc_id``, ``text``
and any other columns): filtering, deduplication, labelling, scoring, mixing,
and writing token files.  ``queries`` applies them to a folder of tables.
"""

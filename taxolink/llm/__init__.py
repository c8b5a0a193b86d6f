"""Preparation of text corpora for language-model training.

Every module reads ``documents``-like tables (``doc_id``, ``text``) through the
DataFrame API.  ``jobs`` holds one function of ``(spark, folder)`` per job.
"""

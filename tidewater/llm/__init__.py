"""Preparation of text corpora for language-model training.

Every operator takes and returns Spark DataFrames with a ``doc_id`` and a ``text``
column. A row is identified by its id and text together, so repeated rows share one
decision and missing ids are allowed.
"""

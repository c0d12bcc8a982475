"""Preparation of text corpora for training language models.

Each module holds one operator over a table of documents (``doc_id``,
``text`` and further columns): sharding, near-duplicate groups, language
identification, removal of repeated passages and repeated lines, token
counts, language-model scores, benchmark decontamination, quality rules and
packing. ``jobs`` holds the named jobs over a folder of tables.
"""

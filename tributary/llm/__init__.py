"""Preparing text corpora for language-model training.

Each module holds one operator that works on any DataFrame with a document
key and a text; ``queries`` applies them to whole tables.  Words are runs of
characters other than the six ASCII white-space characters everywhere.
"""

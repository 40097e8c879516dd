"""Preparing text corpora for language-model training: filtering, deduplication, packing, search.

Each module holds one operator with a general interface; ``queries`` applies them to whole tables.
Nothing else in the library imports this subpackage.
"""

"""Preparing text corpora for language-model training: cleaning, de-duplicating, scoring,
archiving, formatting and packing documents. Nothing outside this subpackage imports it.
"""

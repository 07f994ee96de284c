"""Preparing text corpora for language-model training.

Operators over tables of documents, web pages and vectors: language
identification, token counts, near-duplicate and repeated-passage removal,
main-text extraction, URL filters, benchmark decontamination, source mixing,
sharding and nearest-neighbour search. ``queries`` applies each of them to the
tables of a folder. Nothing outside this package imports it.
"""

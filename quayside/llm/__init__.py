"""Operators that prepare text corpora for training language models:
tokenizing, licence scans, duplicate removal, packing, sharding, URL
filters, quality rules, similarity joins, vector search and language
identification.  Nothing else in the library imports this package."""

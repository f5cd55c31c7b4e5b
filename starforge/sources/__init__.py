"""Readers and writers: landing feeds, stored tables, published layers, source corpora."""

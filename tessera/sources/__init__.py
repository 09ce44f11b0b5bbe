"""Readers and writers: landing tables, line-oriented text files, inputs derived from shared tables."""

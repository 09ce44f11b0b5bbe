"""Whole jobs and table-level entry points: each reads tables under a root folder, runs an
operator pipeline with its default parameters and returns the result DataFrame."""

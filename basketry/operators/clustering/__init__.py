"""Clustering methods over standardized point columns."""

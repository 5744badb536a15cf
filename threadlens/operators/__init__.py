"""Transformations from comment tables to features, graphs, topics and reports."""

"""Shared utilities for handling data skew, bounding resource usage and tolerating executor loss."""

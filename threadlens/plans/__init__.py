"""Restartable end-to-end jobs that write their results to output folders."""

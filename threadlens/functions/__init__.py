"""Row-level column expressions for comments."""

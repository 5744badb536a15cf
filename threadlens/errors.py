"""Errors raised when input cannot be processed correctly."""


class SchemaError(ValueError):
    """A required column is missing or has the wrong data type."""


class CommentKeyError(ValueError):
    """A comment's ``name`` key is missing or is shared by different comments."""


class ReplyCycleError(ValueError):
    """The parent links between comments form a cycle."""


class VectorLengthError(ValueError):
    """Vectors that must have the same dimension have different lengths."""


class TooManyRowsError(ValueError):
    """A table that must fit in a single process exceeds its row limit."""


class SearchPausedError(TimeoutError):
    """A hyperparameter search hit its time limit. Progress is saved, and a rerun resumes from it."""

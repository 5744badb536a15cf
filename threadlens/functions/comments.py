"""Flags derived from a comment's own columns. Flags are 0 or 1 and never null."""

from pyspark.sql import Column
from pyspark.sql.functions import col, lower, when

from threadlens.schema import DELETED_AUTHOR, MODERATOR_AUTHOR


def flag(condition: Column) -> Column:
    """Return 1 where ``condition`` is true and 0 where it is false or null."""
    return when(condition, 1).otherwise(0)


def is_root() -> Column:
    """Flag top-level comments, which reply directly to the post."""
    return flag(col("parent_id") == col("link_id"))


def is_labelled() -> Column:
    """Return whether the comment has a non-null score."""
    return col("ups").isNotNull()


def has_regular_author() -> Column:
    """Return whether the author is a regular user: not null, deleted or the moderator bot."""
    return col("author").isNotNull() & ~col("author").isin(
        DELETED_AUTHOR, MODERATOR_AUTHOR
    )


def special_author_flags() -> dict[str, Column]:
    """Return the ``author_is_moderator`` and ``author_is_deleted`` flag columns."""
    return {
        "author_is_moderator": flag(col("author") == MODERATOR_AUTHOR),
        "author_is_deleted": flag(col("author") == DELETED_AUTHOR),
    }


def visible_body() -> Column:
    """Return the comment body, or an empty string if it is null or deleted."""
    return when(col("body") != DELETED_AUTHOR, col("body")).otherwise("")


def mentions_deleted() -> Column:
    """Flag comments whose author or body contains "deleted" (case-insensitive)."""
    return flag(lower("author").contains("deleted") | lower("body").contains("deleted"))

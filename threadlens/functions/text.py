"""Cleaning, splitting and counting text with JVM expressions.

Every pattern runs in time linear in the text, so very long or hostile comments are safe.
"""

from collections.abc import Collection

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_remove,
    concat_ws,
    length,
    lit,
    lower,
    regexp_count,
    regexp_extract_all,
    regexp_replace,
    size,
    split,
    translate,
    when,
)

from threadlens.functions.comments import flag, visible_body

# Character classes, as they are written inside the brackets of a Java pattern. White space is
# Unicode's, plus the four information separators.
WHITESPACE = r"\p{IsWhite_Space}\x1c-\x1f"
UPPER = r"\p{IsUppercase}"
LOWER = r"\p{IsLowercase}"
TITLE = r"\p{IsTitlecase}"
ASCII_PUNCTUATION = r"\p{Punct}"

# The marks that end a clause, and the characters that count as symbols.
CLAUSE_PUNCTUATION = ".,;:"
SYMBOLS = "*&$%/:;"

_UNCASED = f"[^{LOWER} {UPPER}{TITLE}]*+"
_CAPITAL = f"[{UPPER}{TITLE}]"
_UPPER_WORD = f" {_UNCASED}{UPPER}[^{LOWER} {TITLE}]*+(?= )"
_TITLE_WORD = f" {_UNCASED}(?:{_CAPITAL}{LOWER}*+(?!{_CAPITAL}){_UNCASED})++(?= )"


def strip_links(text: Column) -> Column:
    """Replace each link and the character before it by a space. One that opens a line stays."""
    stripped = regexp_replace(text, rf"[^\n]http[^{WHITESPACE}]+", " ")
    return when(text.contains("http"), stripped).otherwise(text)


def clean_body() -> Column:
    """The text that features are measured on: the visible body without links."""
    return strip_links(visible_body())


def has_entity(text: Column) -> Column:
    """Flags an ampersand with a later semicolon on the same line, as in ``&amp;``."""
    return flag(text.rlike(r"&[^&;\n]*+;"))


def has_link_after_space(text: Column) -> Column:
    """Flags a link that directly follows white space."""
    return flag(text.contains("http") & text.rlike(f"[{WHITESPACE}]https?:"))


def has_link(text: Column) -> Column:
    """Flags a link anywhere in the text."""
    return flag(text.contains("http:") | text.contains("https:"))


def words(text: Column) -> Column:
    """The runs of characters between white space."""
    return array_remove(split(text, f"[{WHITESPACE}]"), "")


def normalized_words(text: Column) -> Column:
    """Words as lexicons list them: lower case, without punctuation at either end."""
    edge = f"[^{WHITESPACE}{ASCII_PUNCTUATION}]"
    return regexp_extract_all(lower(text), lit(f"{edge}(?:[^{WHITESPACE}]*{edge})?"), 0)


def tagger_tokens(text: Column) -> Column:
    """Tokens for word-class tagging: split at plain spaces, with all punctuation removed."""
    return array_remove(
        split(regexp_replace(text, f"{ASCII_PUNCTUATION}+", ""), " "), ""
    )


def extract_punctuation(text: Column) -> Column:
    """Only the ASCII punctuation of the text, a short string that is cheap to count in."""
    return regexp_replace(text, f"[^{ASCII_PUNCTUATION}]+", "")


def count_characters(text: Column, characters: str) -> Column:
    """Occurrences of any of ``characters``."""
    return length(text) - length(translate(text, characters, ""))


def count_words_in_list(word_array: Column, listed: Collection[str]) -> Column:
    """Words whose lower-case form is in ``listed``."""
    return size(F.filter(word_array, lambda word: lower(word).isin(sorted(listed))))


def capitalised_candidates(word_array: Column) -> Column:
    """The words that may hold a capital, with a plain space before and after each.

    Words of lower-case ASCII letters, the great majority, are dropped in runs, which spares them
    the slow Unicode patterns below.
    """
    return regexp_replace(
        concat_ws(" ", lit(""), word_array, lit("")), " [a-z ]+ ", " "
    )


def count_capitals(text: Column) -> Column:
    """Upper-case characters of any script."""
    return regexp_count(text, lit(UPPER))


def count_upper_words(cased_words: Column) -> Column:
    """Of :func:`maybe_capitalised`, the words that have cased letters, all of them upper case."""
    return regexp_count(cased_words, lit(_UPPER_WORD))


def count_title_words(cased_words: Column) -> Column:
    """Of :func:`maybe_capitalised`, the words whose runs of letters have one leading capital."""
    return regexp_count(cased_words, lit(_TITLE_WORD))

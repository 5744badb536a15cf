"""PII detection within a single text: validated matches, candidates and their context words."""

import hashlib
import re
from typing import NamedTuple

import regex

from threadlens.llm import spans

MENTION_SCHEMA = (
    "struct<kind: string, start: int, end: int, crowded: boolean,"
    " identifier: string, patterns: array<bigint>>"
)
PREFILTER_PATTERN = "[0-9@]"
# Candidate identifiers of unknown format: grouped digits, or a token containing a digit or an @.
CANDIDATE_PATTERN = re.compile(
    r"(?<![\w@.+%-])(?:\(?[0-9]++(?:\)?[ .-][0-9]++)++|[\w.+%-]*?[0-9@])[\w@.+%-]*+"
)
MIN_CANDIDATE_LENGTH = 6
CONTEXT_CHARACTERS = 64
CONTEXT_WORD_PATTERN = re.compile(r"[^\W\d_]+|\d+")


def _extract_digits(value: str) -> list[int]:
    return [int(character) for character in value if character.isdigit()]


def _is_ip_address(value: str) -> bool:
    octets = (octet.lstrip("0") for octet in value.split("."))
    return all(len(octet) <= 3 and int(octet or 0) <= 255 for octet in octets)


def _is_card(value: str) -> bool:
    """Return whether ``value`` has 13 to 19 digits and passes the Luhn check."""
    digits = _extract_digits(value)
    doubled = (sum(divmod(2 * digit, 10)) for digit in digits[-2::-2])
    return 13 <= len(digits) <= 19 and (sum(digits[::-2]) + sum(doubled)) % 10 == 0


def _is_phone(value: str) -> bool:
    return 9 <= len(_extract_digits(value)) <= 15


# Known PII formats as (pattern, validator) pairs. The lookbehinds do not affect what matches; they
# stop a failed search from being retried inside the same long run of characters.
FORMATS = {
    "email": (
        regex.compile(
            r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)+"
        ),
        bool,
    ),
    "ip": (re.compile(r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}"), _is_ip_address),
    "card": (re.compile(r"[0-9](?:[ -]?[0-9])++"), _is_card),
    "phone": (re.compile(r"\+[0-9][ ().0-9-]+[0-9]"), _is_phone),
}
# A number adjacent to other digits, such as a card followed by its expiry date, is captured with
# them as one match that fails validation. These stricter fallback patterns extract it: a card with
# no separators or in a major network's grouping, and the longest sequence of digit groups after a
# plus sign that can form one phone number.
EMBEDDED_FORMATS = {
    "card": regex.compile(
        r"(?<![0-9])(?:[0-9]{13,19}"
        r"|(?=2[2-7]|[3-6])[0-9]{4}([ -])(?:[0-9]{4}\1[0-9]{4}\1[0-9]{4}|[0-9]{6}\1[0-9]{5})"
        r")(?![0-9])"
    ),
    "phone": regex.compile(r"\+[0-9](?:[ ().-]{0,2}[0-9]){8,14}(?=\.? )"),
}


class Mention(NamedTuple):
    """A PII span. ``crowded`` is true if it was extracted from a longer run of digits."""

    kind: str | None
    start: int
    end: int
    crowded: bool = False


def find_format_matches(text: str) -> list[Mention]:
    """Return the valid matches of each format, plus valid values embedded in invalid matches."""
    mentions = []
    for kind, (pattern, is_valid) in FORMATS.items():
        for match in pattern.finditer(text):
            if is_valid(match[0]):
                mentions.append(Mention(kind, *match.span()))
            elif kind in EMBEDDED_FORMATS:
                submatches = EMBEDDED_FORMATS[kind].finditer(
                    text, *match.span(), overlapped=True
                )
                mentions += [
                    Mention(kind, *submatch.span(), True)
                    for submatch in submatches
                    if is_valid(submatch[0])
                ]
    return mentions


def find_mentions(text: str) -> list[tuple]:
    """Return :data:`MENTION_SCHEMA` rows: :func:`find_format_matches` results, then candidates.

    Candidates have a null ``kind`` and never overlap a validated match. Identifiers and context
    patterns are hashed, so no PII is stored in plaintext.
    """
    mentions = find_format_matches(text)
    covered = spans.coverage_mask(
        len(text), ((mention.start, mention.end) for mention in mentions)
    )
    for match in CANDIDATE_PATTERN.finditer(text):
        start, end = match.start(), match.start() + len(match[0].rstrip(".+%-"))
        if end - start >= MIN_CANDIDATE_LENGTH and not covered[start:end].any():
            mentions.append(Mention(None, start, end))
    return [
        (
            kind,
            start,
            end,
            is_embedded,
            _hash_identifier(text[start:end]),
            _hash_context_patterns(text, start, end),
        )
        for kind, start, end, is_embedded in mentions
    ]


def _hash_identifier(value: str) -> str:
    return _digest(value.lower(), 16).hex()


def _hash_context_patterns(text: str, start: int, end: int) -> list[int]:
    """Hash a mention's contexts: one word before, two before, two after, and one on each side."""
    before = _words(text[max(start - CONTEXT_CHARACTERS, 0) : start])[-2:]
    after = _words(text[end : end + CONTEXT_CHARACTERS])[:2]
    contexts = ((before[-1:], []), (before, []), ([], after), (before[-1:], after[:1]))
    patterns = {
        " ".join([*left, "_", *right]) for left, right in contexts if left or right
    }
    return sorted(
        int.from_bytes(_digest(pattern, 8), signed=True) for pattern in patterns
    )


def _words(text: str) -> list[str]:
    return [
        "0" if word.isdigit() else word
        for word in CONTEXT_WORD_PATTERN.findall(text.lower())
    ]


def _digest(text: str, n_bytes: int) -> bytes:
    return hashlib.blake2b(text.encode(), digest_size=n_bytes).digest()

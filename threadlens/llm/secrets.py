"""Detect credentials and classify them by how many owners and repositories contain them.

A key copied from a tutorial appears under many owners, whereas a leaked key appears under a single
owner, however often they repeat it. Candidates are therefore hashed, and distinct repositories and
owners are counted per hash across the corpus. Only the hashes are stored and shuffled.
"""

import hashlib
import math
import re
from collections import Counter

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    collect_list,
    count_distinct,
    inline,
    sort_array,
    struct,
    when,
)

from threadlens.llm import spans
from threadlens.llm.tables import materialize_with_row_id
from threadlens.support.skew import HotKeys

# Formats that are always reported, as kind -> (regex with a "value" group, minimum value length).
FORMATS = {
    "assign": (
        re.compile(
            r"""(password|passwd|secret|token|api_?key)["']? *[:=] *["']?"""
            r"(?P<value>[A-Za-z0-9+/_.=-]+)",
            re.ASCII | re.IGNORECASE,
        ),
        6,
    ),
    "access": (re.compile(r"(?P<value>AKIA[A-Z0-9]+)"), 20),
    "hex": (re.compile(r"(?P<value>[0-9a-f]{24,})"), 24),
}
# Other long, random-looking tokens are reported only if they are classified as live.
OPAQUE = "opaque"
LONG_TOKEN_PATTERN = re.compile(r"[A-Za-z0-9+/_-]{20,}")
PREFILTER_PATTERN = (
    r"(?i:(password|passwd|secret|token|api_?key)[\"']? *[:=])|[A-Za-z0-9+/_-]{20}"
)
# Keywords that mark a value as a placeholder.
PLACEHOLDER_PATTERN = re.compile(
    r"example|sample|dummy|changeme|placeholder|your|xxxx", re.IGNORECASE
)
SAME_CLASS_RUN_PATTERN = re.compile(r"[A-Z]?[a-z]+|[A-Z]+|[0-9]+")
# Random tokens switch character class (case or digit) at least this often; names and paths do not.
MAX_MEAN_RUN = 3.0
MIN_BITS_PER_CHARACTER = 2.5
CANDIDATE_SCHEMA = "struct<start: int, rank: int, kind: string, end: int, digest: string, live_looking: boolean>"


def scan_secrets(
    docs: DataFrame,
    repository: Column | str = "doc_id",
    owner: Column | str = "source",
    example_owners: int = 3,
    example_repositories: int = 5,
) -> DataFrame:
    """Return ``doc_id`` and ``findings`` for each row, with findings sorted by start, then format.

    A finding is a span with the value's ``digest``, ``n_repositories``, ``n_owners`` and a verdict.
    The first matching verdict applies:

    - ``example``: at least ``example_owners`` owners and ``example_repositories`` repositories;
    - ``placeholder``: the value has low entropy or contains a placeholder keyword;
    - ``live``: the value has at most one owner;
    - ``shared``: anything else, such as a real key in a few forks.

    Matches of :data:`FORMATS` are reported regardless of verdict. Other random tokens, of kind
    ``opaque``, are reported only if live. Null repositories and owners are not counted, and
    duplicate rows do not affect the counts. An empty or null text has no findings.
    """
    matches = spans.search("text", PREFILTER_PATTERN, find_candidates, CANDIDATE_SCHEMA)
    scanned = materialize_with_row_id(
        docs.select("doc_id", repository, owner, matches).toDF(
            "doc_id", "repo", "owner", "found"
        ),
        "secrets",
    )
    candidates = scanned.select("row", "repo", "owner", inline("found"))
    digest_counts = candidates.groupBy("digest").agg(
        count_distinct("repo").alias("n_repositories"),
        count_distinct("owner").alias("n_owners"),
    )
    n_owners = col("n_owners")
    n_repositories = col("n_repositories")
    verdict = (
        when(
            (n_owners >= example_owners) & (n_repositories >= example_repositories),
            "example",
        )
        .when(~col("live_looking"), "placeholder")
        .when(n_owners <= 1, "live")
        .otherwise("shared")
    )
    finding = struct(
        "kind", "start", "end", "digest", n_repositories, n_owners, "verdict"
    )
    ordered = sort_array(
        collect_list(struct("start", "rank", finding.alias("finding")))
    )
    findings = (
        HotKeys.find(candidates, "digest")
        .join(candidates, digest_counts, "digest", "inner", spread_by="row")
        .withColumn("verdict", verdict)
        .filter((col("kind") != OPAQUE) | (col("verdict") == "live"))
        .groupBy("row")
        .agg(ordered["finding"].alias("findings"))
    )
    return scanned.join(findings, "row", "left").select(
        "doc_id", coalesce("findings", array()).alias("findings")
    )


def find_candidates(text: str) -> list[tuple]:
    """Return the candidate secrets in ``text`` as tuples matching :data:`CANDIDATE_SCHEMA`."""
    matches = [
        (rank, kind, match.span(), match["value"])
        for rank, (kind, (pattern, min_length)) in enumerate(FORMATS.items())
        for match in pattern.finditer(text)
        if len(match["value"]) >= min_length
    ]
    covered = spans.coverage_mask(len(text), (bounds for _, _, bounds, _ in matches))
    matches += [
        (len(FORMATS), OPAQUE, match.span(), match[0])
        for match in LONG_TOKEN_PATTERN.finditer(text)
        if _looks_random(match[0]) and not covered[match.start() : match.end()].any()
    ]
    return [
        (
            start,
            rank,
            kind,
            end,
            hashlib.sha256(value.encode()).hexdigest(),
            _looks_live(value),
        )
        for rank, kind, (start, end), value in matches
    ]


def find_credentials(text: str) -> list[spans.Span]:
    """Return spans to redact for secret assignments and access keys, regardless of ownership.

    Bare hex strings are excluded because they are just as likely to be checksums.
    """
    return [
        spans.Span("secret", *match.span())
        for pattern, min_length in (FORMATS["assign"], FORMATS["access"])
        for match in pattern.finditer(text)
        if len(match["value"]) >= min_length
    ]


CREDENTIAL_FINDER = spans.SpanFinder(
    r"""[:=] *["']?[A-Za-z0-9+/_.=-]{6}|AKIA""", find_credentials
)


def _looks_random(token: str) -> bool:
    return len(token) <= MAX_MEAN_RUN * len(SAME_CLASS_RUN_PATTERN.findall(token))


def _looks_live(value: str) -> bool:
    frequencies = [count / len(value) for count in Counter(value).values()]
    entropy = -sum(freq * math.log2(freq) for freq in frequencies)
    return entropy >= MIN_BITS_PER_CHARACTER and not PLACEHOLDER_PATTERN.search(value)

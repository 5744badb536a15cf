"""Tests for secret scanning. All credentials are synthetic."""

import hashlib
import random
import re

import pytest

from tests.helpers import assert_same_rows
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    read_column_by_doc_id,
    with_conflicting_columns,
)
from threadlens.llm import queries
from threadlens.llm.secrets import scan_secrets

REFERENCE_FORMATS = {
    "assign": (
        r"""(?ai)(password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)""",
        2,
        6,
    ),
    "access": ("AKIA[A-Z0-9]+", 0, 20),
    "hex": ("[0-9a-f]+", 0, 24),
}
FRAGMENTS = [
    "ToKen",
    "toKen",
    "api_key",
    "passwd=",
    ": ",
    '"',
    " ",
    "AKIA",
    "Q7" * 4,
    "0af" * 4,
    "é😀",
]


def reference_summary(text):
    spans = sorted(
        (match.start(), rank, kind, match.end())
        for rank, (kind, (pattern, group, min_length)) in enumerate(
            REFERENCE_FORMATS.items()
        )
        for match in re.finditer(pattern, text or "")
        if len(match[group]) >= min_length
    )
    serialized = ",".join(f"{kind}:{start}:{end}" for start, _, kind, end in spans)
    return (
        *map(serialized.count, REFERENCE_FORMATS),
        hashlib.sha256(serialized.encode()).hexdigest(),
    )


def test_known_formats_match_reference_regexes(spark, medium_tables, tmp_path):
    rng = random.Random(0)
    texts = [
        *EDGE_CASE_TEXTS,
        *read_column_by_doc_id(medium_tables, "documents", "text").values(),
    ]
    texts += ["".join(rng.choices(FRAGMENTS, k=30)) for _ in range(500)]
    documents(spark, texts).coalesce(1).write.parquet(f"{tmp_path}/documents.parquet")
    actual = queries.secret_findings(spark, str(tmp_path)).drop(
        "spans", "n_live", "n_example"
    )
    assert_same_rows(
        actual, [(n, *reference_summary(text)) for n, text in enumerate(texts)]
    )


@pytest.mark.usefixtures("tight_limits")
def test_owner_counts_distinguish_examples_from_live_credentials(spark):
    cases = [
        (
            "token=k3Jx9Qm2Lp",
            [f"owner{n}" for n in range(30)],
            [("assign", 30, 30, "example")],
        ),
        ("token=Zr8Vb1Nc5T", ["one"] * 30, [("assign", 30, 1, "live")]),
        ("token=Hy4Wd7Fg0S", ["one", "fork"], [("assign", 2, 2, "shared")]),
        ("password=changeme", [None], [("assign", 1, 0, "placeholder")]),
        ("use q8Zk3Lm9Xw2Rt7Bv4Nc6Yd1", ["one"], [("opaque", 1, 1, "live")]),
        ("use p5Hs0Jf3Kg8Tu1Ea6Wi9Oz2", list("abcde"), []),
        ("see docs/2024/SomeLongCamelCaseName_v2", ["one"], []),
        (None, ["one"], []),
    ]
    texts, owners, expected = zip(
        *((t, owner, e) for t, owners, e in cases for owner in owners)
    )
    docs = with_conflicting_columns(documents(spark, texts, source=owners))
    rows = sorted(scan_secrets(docs.union(docs)).collect())
    actual = [
        [(f.kind, f.n_repositories, f.n_owners, f.verdict) for f in r.findings]
        for r in rows
    ]
    assert actual[::2] == actual[1::2] == list(expected)


def test_rows_with_null_ids_keep_separate_findings(spark):
    docs = documents(spark, ["secret: abc123xyz", "clean"], doc_id=[None, None])
    assert sorted(len(row.findings) for row in scan_secrets(docs).collect()) == [0, 1]
    assert scan_secrets(docs.limit(0)).collect() == []


def test_distinct_repository_and_owner_counts_match_reference(spark):
    rng = random.Random(2)
    values = [hashlib.md5(bytes([n])).hexdigest()[:16] for n in range(60)]
    weights = [1 / (n + 1) ** 1.5 for n in range(60)]
    secrets_per_doc = [
        rng.choices(values, weights, k=rng.randrange(4)) for _ in range(300)
    ]
    repositories = rng.choices([None, *"abcdefghijkl"], k=300)
    owners = rng.choices([None, *"vwxyz"], k=300)
    texts = [
        " ".join(f"token={value}" for value in doc_secrets)
        for doc_secrets in secrets_per_doc
    ]
    docs = documents(spark, texts, lang=repositories, source=owners)

    def classify_secret(value):
        n_repositories, n_owners = (
            len(
                {
                    key
                    for key, doc_secrets in zip(keys, secrets_per_doc)
                    if value in doc_secrets
                }
                - {None}
            )
            for keys in (repositories, owners)
        )
        if n_owners >= 3 and n_repositories >= 5:
            return n_repositories, n_owners, "example"
        return n_repositories, n_owners, "shared" if n_owners > 1 else "live"

    expected = [
        [classify_secret(value) for value in doc_secrets]
        for doc_secrets in secrets_per_doc
    ]
    assert {verdict for findings in expected for *_, verdict in findings} == {
        "example",
        "shared",
        "live",
    }
    rows = sorted(scan_secrets(docs, repository="lang").collect())
    assert [[finding[-3:] for finding in row.findings] for row in rows] == expected

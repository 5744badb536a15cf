"""Tests for PII detection and redaction. All addresses and numbers are synthetic."""

import hashlib
import random
import re
import time
from collections import Counter, defaultdict
from dataclasses import replace

import pytest

from tests.helpers import (
    LOW_LIMIT_OVERRIDES,
    assert_same_rows,
    get_query_plan,
    override_spark_conf,
)
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    read_column_by_doc_id,
    with_conflicting_columns,
)
from threadlens.llm import queries
from threadlens.llm.mentions import find_mentions
from threadlens.llm.pii import BootstrapConfig, find_personal_data, redact
from threadlens.support.limits import BROADCAST_BYTES
from threadlens.support.scratch import materialize
from threadlens.support.small import create_small_dataframe

FRAGMENTS = [
    "a",
    "_",
    "@b.c",
    ".",
    "1",
    "0255",
    ".256",
    ".7.8",
    " ",
    "-",
    "+1",
    "(",
    "4242" * 2,
    "é😀",
    "٣",
]


def extract_digits(value):
    return [int(digit) for digit in re.findall("[0-9]", value)]


def passes_luhn(value):
    weighted = (
        digit * (1 + i % 2) for i, digit in enumerate(reversed(extract_digits(value)))
    )
    return sum(product - 9 * (product > 9) for product in weighted) % 10 == 0


REFERENCE_FORMATS = {
    "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", bool),
    "ip": (
        r"[0-9]+(\.[0-9]+){3}",
        lambda value: max(map(int, value.split("."))) <= 255,
    ),
    "card": (
        r"[0-9]([ -]?[0-9])+",
        lambda v: 13 <= len(extract_digits(v)) <= 19 and passes_luhn(v),
    ),
    "phone": (
        r"\+[0-9][ ().0-9-]+[0-9]",
        lambda value: 9 <= len(extract_digits(value)) <= 15,
    ),
}


def reference_spans(text):
    return [
        (kind, *match.span())
        for kind, (pattern, is_valid) in REFERENCE_FORMATS.items()
        for match in re.finditer(pattern, text or "")
        if is_valid(match[0])
    ]


def test_validated_mentions_match_reference_regexes():
    rng, kinds = random.Random(0), set()
    for _ in range(3_000):
        text = "".join(rng.choices(FRAGMENTS, k=25))
        actual = [
            mention[:3]
            for mention in find_mentions(text)
            if mention[0] and not mention[3]
        ]
        assert actual == reference_spans(text), text
        kinds |= {kind for kind, _, _ in actual}
    assert kinds == set(REFERENCE_FORMATS)


@pytest.mark.parametrize(
    ("text", "values"),
    [
        ("é 4242 4242 4242 4242 12/30", ["4242 4242 4242 4242"]),
        ("5001 4242-4242-4242-4242", ["4242-4242-4242-4242"]),
        ("5001 4242 4242 4242 4242", ["4242 4242 4242 4242"]),
        (
            "3782 822463 10005 4111111111111111",
            ["3782 822463 10005", "4111111111111111"],
        ),
        (
            "+1 (555) 010-0000 4111111111111111",
            ["4111111111111111", "+1 (555) 010-0000"],
        ),
        ("+1 (555) 010-0000. 192.0.2.100", ["+1 (555) 010-0000"]),
        ("4111111111111112 4111111111111113", []),
        ("14111111111111111 41111111111111111115", []),
        (" ".join(map(str, range(1900, 2100))), []),
        ("+1234567890123456 7", []),
    ],
)
def test_numbers_embedded_in_longer_runs_match_only_standard_formats(text, values):
    mentions = find_mentions(text)
    assert [
        text[start:end] for _, start, end, is_embedded, *_ in mentions if is_embedded
    ] == values


@pytest.mark.parametrize(
    "run", ["a", "1", "1 ", "a.", "+1(", "0" * 5_000 + ".", "1-", "4000 "]
)
def test_long_runs_take_linear_time(run):
    start_time = time.process_time()
    find_mentions(run * (300_000 // len(run)) + "1x @ 1")
    assert time.process_time() - start_time < 10


def test_personal_data_query_matches_reference_spans(spark, small_tables):
    expected = []
    for doc_id, text in read_column_by_doc_id(
        small_tables, "documents", "text"
    ).items():
        serialized = ",".join(
            f"{kind}:{start}:{end}" for kind, start, end in reference_spans(text)
        )
        digest = hashlib.sha256(serialized.encode()).hexdigest()
        expected.append(
            (doc_id, *map(serialized.count, REFERENCE_FORMATS), digest, serialized, 0)
        )
    assert_same_rows(queries.personal_data(spark, small_tables), expected)


@pytest.mark.parametrize(
    ("rounds", "limits", "second_hand"),
    [(1, LOW_LIMIT_OVERRIDES, set()), (3, {}, {"777-0000"})],
)
def test_bootstrap_infers_new_identifiers_from_seed_patterns(
    spark, rounds, limits, second_hand
):
    seeds = [f"+1 555 010 {n:04d}" for n in range(60)]
    local_numbers = {f"(555) 01{n}-4567" for n in range(4)}
    texts = [
        f"Please call {number}." for number in [*seeds, *local_numbers, "License-2.0"]
    ]
    # Too few seeds follow "fax", so that pattern is only trusted once the local numbers are accepted.
    texts += [f"fax {number}" for number in [*seeds[:7], *local_numbers, "777-0000"]]
    texts += [f"{word} License-2.0" for word in ("under", "see", "the", "its")]
    # Duplicate mentions count only once.
    texts += [f"order {seeds[0]}"] * 50 + ["order 123456"]
    with override_spark_conf(spark, limits):
        rows = find_personal_data(
            documents(spark, texts), BootstrapConfig(rounds=rounds)
        ).collect()
    actual = {
        (s.kind, texts[row.doc_id][s.start : s.end])
        for row in rows
        for s in row.inferred
    }
    assert actual == {("phone", number) for number in local_numbers | second_hand}
    assert all(sorted(row.spans) == sorted(row.certain + row.inferred) for row in rows)


def test_redact_replaces_only_pii_spans(spark):
    redactions = {
        "é😀 a@b.org, 10.0.0.1!": "é😀 [email], [ip]!",
        "x@1.2.3.4 and 4242 4242 4242 4242": "[email] and [card]",
        "+1 (555) 010-0000": "[phone]",
        "192.0.2.100 4111111111111111 12/30": "[ip] [card] 12/30",
    }
    texts = [*redactions, *redactions, *EDGE_CASE_TEXTS]
    docs = with_conflicting_columns(
        documents(spark, texts, doc_id=[None, 1] * (len(texts) // 2))
    )
    redacted = redact(docs)
    assert redacted.columns == docs.columns
    expected = [
        (row[0], redactions.get(row.text, row.text), *row[2:]) for row in docs.collect()
    ]
    assert Counter(map(tuple, redacted.collect())) == Counter(expected)


def test_only_inferred_spans_count_towards_broadcast_limit(spark):
    texts = [f"Please call +1 555 010 {n:04d}" for n in range(60)]
    texts.append("Please call (555) 010-4567 or write to a@mail.example")
    docs = materialize(documents(spark, texts), "documents")
    with override_spark_conf(
        spark, LOW_LIMIT_OVERRIDES | {BROADCAST_BYTES.setting: 1_000}
    ):
        redacted = redact(docs, BootstrapConfig(rounds=1))
        assert not re.search(r"\bExchange", get_query_plan(redacted))
    actual = Counter(row.text for row in redacted.collect())
    assert actual == {
        "Please call [phone]": 60,
        "Please call [phone] or write to [email]": 1,
    }


def test_redact_removes_all_card_and_phone_numbers_from_test_corpus(
    spark, medium_tables
):
    for row in redact(queries.table(spark, medium_tables, "documents")).collect():
        numbers = re.findall(r"\+1 \([0-9]+\) [0-9-]+|[0-9]+", row.text or "")
        assert not reference_spans(row.text) and not reference_spans(
            ", ".join(numbers)
        ), row.doc_id


def test_tied_kinds_resolve_to_last_alphabetically(spark):
    texts = [f"call +1 555 010 {n:04d}" for n in range(30)]
    texts += [f"mail user{n}@mail.example" for n in range(30)] + [
        "call 777-0000",
        "mail 777-0000",
    ]
    rows = find_personal_data(
        documents(spark, texts), BootstrapConfig(rounds=1)
    ).collect()
    assert [span.kind for row in rows for span in row.inferred] == ["phone"] * 2


def reference_bootstrap(mentions, config):
    seeds = {identifier: (kind, 1.0) for identifier, kind, _ in mentions if kind}
    identifiers_by_pattern = defaultdict(set)
    contexts = defaultdict(set)
    accepted = {}
    for identifier, _, patterns in mentions:
        contexts[identifier].add(tuple(patterns))
        for pattern in patterns:
            identifiers_by_pattern[pattern].add(identifier)
    for _ in range(config.rounds):
        known, accepted, precision = seeds | accepted, {}, Counter()
        for pattern, identifiers in identifiers_by_pattern.items():
            for kind, confidence in map(known.get, identifiers & known.keys()):
                precision[pattern, kind] += confidence / (
                    len(identifiers) + config.doubt
                )
        trusted = Counter(
            {key: p for key, p in precision.items() if p >= config.min_precision}
        )
        for identifier in contexts.keys() - seeds.keys():
            candidate_contexts = contexts[identifier]
            support, kind = max(
                (
                    sum(
                        max(trusted[pattern, kind] for pattern in context)
                        for context in candidate_contexts
                    ),
                    kind,
                )
                for kind in ("email", "phone")
            )
            if support / len(candidate_contexts) >= config.min_confidence:
                accepted[identifier] = (kind, support / len(candidate_contexts))
    return accepted


def test_bootstrap_matches_reference_on_random_graph(spark):
    rng, mentions = random.Random(3), []
    for n in range(400):
        kind, pattern_ids = ("email", range(60)) if n % 2 else ("phone", range(55, 115))
        seed_kind = kind if rng.random() < 0.65 else None
        mentions += [
            (f"id{n}", seed_kind, rng.sample(pattern_ids, 2))
            for _ in range(rng.randint(1, 3))
        ]
    config = BootstrapConfig(rounds=2, min_precision=0.601, min_confidence=0.301)
    expected = reference_bootstrap(mentions, config)
    assert (
        0
        < len(reference_bootstrap(mentions, replace(config, rounds=1)))
        < len(expected)
    )

    schema = "identifier string, kind string, patterns array<bigint>"
    actual = config.discover(
        create_small_dataframe(spark, mentions + mentions[:50] * 3, schema)
    )
    assert_same_rows(
        actual,
        [(identifier, *prediction) for identifier, prediction in expected.items()],
    )

import hashlib
import random
import re
from unittest.mock import Mock

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from tests.helpers import (
    LOW_LIMIT_OVERRIDES,
    assert_same_rows,
    get_query_plan,
    override_spark_conf,
)
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    ascii_lower,
    assert_matches_sql,
    documents,
    read_column_by_doc_id,
    with_conflicting_columns,
)
from threadlens.llm import decontamination, queries, queries_sql
from threadlens.llm.batches import Words
from threadlens.llm.decontamination import Decontaminator, WindowSet
from threadlens.support.small import create_small_dataframe


def benchmark(spark, items):
    return create_small_dataframe(spark, items, "item_id bigint, text string")


def random_two_word_text(seed, n_words):
    """Generate text from a two-word vocabulary so that n-gram windows repeat and overlap."""
    return "".join(
        random.Random(seed).choices(["Ab ", "ab_", "É1, "], [1, 1, 2], k=n_words)
    )


@pytest.fixture(scope="module")
def tangled(spark, tmp_path_factory):
    folder = str(tmp_path_factory.mktemp("tangled"))
    items = [(n, random_two_word_text(n, 4 + n)) for n in range(2, 14)]
    items += [
        (20, None),
        (21, "?!"),
        (22, "two words"),
        (23, "two words"),
        (22, "ONE"),
        items[0],
    ]
    benchmark(spark, items).write.parquet(f"{folder}/benchmark.parquet")
    texts = [
        *EDGE_CASE_TEXTS[:-1],
        "two",
        "words",
        *(random_two_word_text(100 + n, n) for n in range(80)),
    ]
    documents(spark, texts).write.parquet(f"{folder}/documents.parquet")
    return folder


@pytest.mark.parametrize("tables", ["small_tables", "tangled"])
def test_benchmark_overlap_matches_sql(spark, request, tables):
    folder = request.getfixturevalue(tables)
    assert_matches_sql(
        queries.benchmark_overlap(spark, folder), queries_sql.BENCHMARK_OVERLAP, folder
    )


def reference_words(text):
    return re.findall("[a-z0-9\x80-\U0010ffff]+", ascii_lower(text))


def test_benchmark_overlap_matches_brute_force_search(spark, tangled):
    windows = []
    for item in pq.read_table(f"{tangled}/benchmark.parquet").to_pylist():
        words = reference_words(item["text"])
        starts = range(max(len(words) - 9, bool(words)))
        windows += [
            (str(item["item_id"]), words[start : start + 10]) for start in starts
        ]
    expected = []
    for doc_id, text in read_column_by_doc_id(tangled, "documents", "text").items():
        words, hit_positions, item_ids = reference_words(text), set(), set()
        for item_id, window in windows:
            for start in range(len(words)):
                if words[start : start + len(window)] == window:
                    hit_positions.update(range(start, start + len(window)))
                    item_ids.add(item_id)
        digest = hashlib.sha256(",".join(sorted(item_ids)).encode()).hexdigest()
        expected.append(
            (
                doc_id,
                len(words),
                len(hit_positions),
                len(item_ids),
                digest,
                bool(hit_positions),
            )
        )
    assert_same_rows(queries.benchmark_overlap(spark, tangled), expected)


def test_sharded_index_matches_unsharded_index(spark, tangled):
    items, docs = (
        queries.table(spark, tangled, name) for name in ("benchmark", "documents")
    )
    unsharded = Decontaminator.of(items)
    sharded = Decontaminator.of(items, index_bytes=1_500)
    assert unsharded.n_parts == 1 and sharded.n_parts > 2
    assert "Exchange" not in get_query_plan(unsharded.find(docs))
    assert_same_rows(
        sharded.find(docs).drop("passages"), unsharded.find(docs).drop("passages")
    )


def test_hash_collisions_cause_no_false_positives(monkeypatch):
    monkeypatch.setattr(decontamination, "HASH_BASE", np.uint64(0))
    index = WindowSet.build(
        pa.table({"window": ["a b", "a c", "a c b"], "item_ids": [["1"]] * 3})
    )
    words = Words.split(pa.array(["a a c a b"]), decontamination.WORD_ROLES)
    starts_by_length = {
        length: starts.tolist() for starts, length, _ in index.occurrences(words)
    }
    assert starts_by_length == {2: [1, 3], 3: []}


def test_removes_contaminated_passages_or_documents(spark):
    decontaminator = Decontaminator.of(
        benchmark(spark, [(1, "what is é plus two"), (None, "leak")]), 3
    )
    redactions = {
        "😀 So: WHAT is é, plus two? Leak!": "😀 So: [removed]? [removed]!",
        f"{EDGE_CASE_TEXTS[-1]} é plus two": f"{EDGE_CASE_TEXTS[-1]} [removed]",
    }
    texts = [*EDGE_CASE_TEXTS, "what is", "what is", *redactions, *redactions]
    docs = with_conflicting_columns(documents(spark, texts, doc_id=[None] * len(texts)))
    filtered_df = decontaminator.drop_documents(docs)
    redacted_df = decontaminator.remove_passages(docs)
    assert filtered_df.columns == redacted_df.columns == docs.columns
    assert filtered_df.collect() == docs.collect()[:-4]
    assert [row.text for row in redacted_df.collect()] == [
        redactions.get(text, text) for text in texts
    ]


def test_handles_empty_tables(spark):
    decontaminator = Decontaminator.of(benchmark(spark, []))
    assert decontaminator.find(documents(spark, ["a b"])).select(
        "n_words", "n_hit"
    ).first() == (2, 0)
    assert decontaminator.find(documents(spark, [])).collect() == []


@pytest.mark.parametrize(
    "limits", [{}, LOW_LIMIT_OVERRIDES], ids=["broadcast", "salted"]
)
def test_sharded_index_does_not_materialize_text_or_require_ids(
    spark, monkeypatch, limits
):
    items = benchmark(spark, [(n, f"made up item {n}") for n in range(12)])
    texts = [None, "", "clean", *["made up item 3, é made up item 4"] * 30]
    texts += [" and ".join(f"made up item {n}" for n in range(12))]
    ids = [None, 1] * (len(texts) // 2)
    docs = with_conflicting_columns(documents(spark, texts, doc_id=ids))
    unsharded = Decontaminator.of(items)
    sharded = Decontaminator.of(items, index_bytes=300)
    assert sharded.n_parts == 3

    materialize_spy = Mock(wraps=decontamination.materialize)
    monkeypatch.setattr(decontamination, "materialize", materialize_spy)
    with override_spark_conf(spark, limits):
        redacted_df = sharded.remove_passages(docs)
        assert redacted_df.columns == docs.columns
        assert_same_rows(redacted_df, unsharded.remove_passages(docs))
    assert {tuple(call.args[0].columns) for call in materialize_spy.call_args_list} == {
        ("digest", "hits")
    }

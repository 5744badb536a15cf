import re
from collections import Counter

import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import col, lit, when

import corpus_pipeline
from tests.helpers import index_by_key
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    random_text,
    read_column_by_doc_id,
    with_conflicting_columns,
)
from threadlens.llm import queries
from threadlens.llm.queries import table
from threadlens.support.scratch import materialize

ORIGINAL, COPY, NEAR_COPY, LEAK, PRIVATE, FOREIGN, UNLABELLED = range(-7, 0)


@pytest.fixture(scope="module")
def after(spark, small_tables):
    """Run the pipeline on the test corpus plus injected synthetic rows and return each stage's output by name."""
    texts, langs = (
        read_column_by_doc_id(small_tables, "documents", column)
        for column in ("text", "lang")
    )
    words = [
        w for n in texts if langs[n] == "en" for w in texts[n].split() if w.isalpha()
    ]
    original, contaminated, private, unlabelled = (
        " ".join(words[n::13][:1_500]) for n in range(4)
    )
    passage = pq.read_table(f"{small_tables}/benchmark.parquet")["text"][0].as_py()
    injected_rows = [
        (ORIGINAL, original, "en"),
        (ORIGINAL, original, "en"),
        (COPY, original, "en"),
        (NEAR_COPY, f"{original.title()} more", "en"),
        (LEAK, f"{contaminated} {passage.upper()}", "en"),
        (PRIVATE, f"{private} someone@mail.example", "en"),
        (FOREIGN, "Это выдуманный текст на другом языке. " * 20, None),
        (UNLABELLED, unlabelled, None),
        *((None, text, None) for text in EDGE_CASE_TEXTS),
    ]
    ids, injected_texts, injected_langs = zip(*injected_rows)
    injected_docs = documents(
        spark, injected_texts, doc_id=ids, lang=injected_langs, source=[None] * len(ids)
    )
    docs = with_conflicting_columns(
        table(spark, small_tables, "documents").union(injected_docs)
    )
    results = {"input": docs}
    for name, stage in corpus_pipeline.STAGES:
        results[name] = docs = materialize(stage(spark, docs, small_tables), name)
    return results


def get_injected_ids(docs):
    return sorted(
        row.doc_id for row in docs.filter("doc_id < 0").select("doc_id").collect()
    )


def test_each_filter_stage_removes_expected_rows(after):
    assert get_injected_ids(after["language_id"]) == [
        ORIGINAL,
        *range(ORIGINAL, FOREIGN),
        UNLABELLED,
    ]
    assert (
        after["language_id"]
        .filter("text IS NULL OR text = '' OR lang IS NULL")
        .isEmpty()
    )
    assert get_injected_ids(after["near_dedup"]) == [
        ORIGINAL,
        LEAK,
        PRIVATE,
        UNLABELLED,
    ]
    assert get_injected_ids(after["decontamination"]) == [ORIGINAL, PRIVATE, UNLABELLED]
    assert after["decontamination"].count() > 0.75 * after["input"].count()


def test_pii_stage_redacts_pii_and_leaves_clean_texts_unchanged(after):
    before, redacted = (
        index_by_key(after[name].filter("doc_id < 0"), "text", "n_chars", key="doc_id")
        for name in ("decontamination", "pii")
    )
    text = before[PRIVATE][0].replace("someone@mail.example", "[email]")
    assert redacted == before | {PRIVATE: (text, len(text))}
    assert after["pii"].count() == after["decontamination"].count()


def test_stages_preserve_schema_and_mixing_only_samples_existing_rows(after):
    *upstream_outputs, mixed = after.values()
    assert all(docs.dtypes == after["input"].dtypes for docs in upstream_outputs)
    assert mixed.count() > 50
    assert mixed.drop("domain", "epoch", "ticket").subtract(after["pii"]).isEmpty()


def test_empty_tables_produce_empty_output(spark, small_tables, tmp_path):
    for name in ("documents", "benchmark"):
        table(spark, small_tables, name).limit(0).write.parquet(
            f"{tmp_path}/{name}.parquet"
        )
    for job in (corpus_pipeline.run, queries.simhash_groups, queries.personal_data):
        assert job(spark, str(tmp_path)).collect() == []


def test_language_filter_drops_only_outliers_from_unlabelled_corpus(spark):
    texts = [*(random_text(n, 60) for n in range(200)), "123", None]
    docs = documents(spark, texts, lang=[None] * len(texts))
    filtered = corpus_pipeline.filter_by_language(spark, docs, "")
    assert index_by_key(filtered, "lang", key="doc_id") == dict.fromkeys(
        range(200), "und"
    )


def test_credentials_are_fully_redacted(spark):
    # These credentials are synthetic.
    redactions = {
        'é API_KEY = "abcdefgh" x': 'é [secret]" x',
        "password:ab4111111111111111cd": "[secret]",
        f"AKIA{'Q' * 16} a@mail.example": "[secret] [email]",
    }
    texts = [*redactions, "token: short", f"checksum {'ab' * 16}"]
    redacted = corpus_pipeline.redact_personal_data(spark, documents(spark, texts), "")
    assert [row.text for row in sorted(redacted.collect())] == [
        redactions.get(t, t) for t in texts
    ]


@pytest.mark.parametrize("name", ["near_dedup", "decontamination", "pii"])
def test_intermediate_stages_handle_edge_case_and_duplicate_rows(
    spark, small_tables, name
):
    nulls = [None] * len(EDGE_CASE_TEXTS)
    edge_case_docs = documents(spark, EDGE_CASE_TEXTS, lang=nulls, source=nulls)
    docs = with_conflicting_columns(edge_case_docs.union(edge_case_docs))
    result = dict(corpus_pipeline.STAGES)[name](spark, docs, small_tables)
    # The first three texts have no words, so they are near duplicates of each other.
    expected = (
        docs.filter("doc_id NOT IN (1, 2)").distinct() if name == "near_dedup" else docs
    )
    assert Counter(result.collect()) == Counter(expected.collect())


def test_mixing_uses_existing_domain_and_overwrites_epoch_and_ticket(spark):
    texts = [*(random_text(n, 9) for n in range(60)), *EDGE_CASE_TEXTS]
    domain = when(col("doc_id") < 30, "books")
    existing_columns = {"domain": domain, "epoch": lit("x"), "ticket": lit(7)}
    docs = documents(spark, texts, source=[None] * len(texts)).withColumns(
        existing_columns
    )
    rows = corpus_pipeline.mix_sources(spark, docs, "").collect()
    assert {(row.domain, row.doc_id < 30) for row in rows} == {
        ("books", True),
        ("web", False),
    }
    assert {row.epoch for row in rows} == {0, 1} and len(
        {row.ticket for row in rows}
    ) == len(rows)
    assert all(row.text == texts[row.doc_id] for row in rows)


def test_cli_resumes_after_last_completed_stage(spark, tmp_path, monkeypatch, capsys):
    documents(spark, ["a", "bb", "ccc"]).write.parquet(f"{tmp_path}/documents.parquet")
    argv = ["--tables", str(tmp_path), "--output", f"{tmp_path}/out"]
    failing_condition = "raise_error('stopped') IS NULL"

    def run_filters(**conditions):
        stages = [
            (name, lambda _, docs, __, condition=condition: docs.filter(condition))
            for name, condition in conditions.items()
        ]
        monkeypatch.setattr(corpus_pipeline, "STAGES", stages)
        corpus_pipeline.main(argv)

    monkeypatch.setattr(corpus_pipeline, "build_session", lambda: spark)
    with pytest.raises(Exception, match="stopped"):
        run_filters(first="doc_id > 0", second=failing_condition)
    run_filters(first=failing_condition, second="doc_id > 1")
    sizes = re.findall(r"([a-z]+)\| *(\d+)\| *(\d+)", capsys.readouterr().out)
    assert sizes == [("input", "3", "6"), ("first", "2", "5"), ("second", "1", "3")]

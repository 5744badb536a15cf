import json
import re
import string

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers.models import WordPiece

from tests.helpers import index_by_key, get_query_plan
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    read_column_by_doc_id,
    with_conflicting_columns,
)
from threadlens.llm import queries
from threadlens.llm.token_counts import PieceAutomaton, count_tokens
from threadlens.llm.vocabulary import Vocabulary

PUNCTUATION = re.escape(string.punctuation)
WORD_PATTERN = re.compile(rf"[{PUNCTUATION}]|[^ \t-\r{PUNCTUATION}]+")
VOCABULARY_STRATEGY = st.frozensets(st.text("abé", min_size=1, max_size=5), max_size=25)


def reference_piece_count(word, vocabulary):
    """Count pieces by brute-force greedy longest match; return 0 if the word cannot be tokenized."""
    n_pieces, start = 0, 0
    while start < len(word):
        allowed_pieces = vocabulary.continuing if start else vocabulary.opening
        match_lengths = [
            n for n in range(1, 9) if word[start : start + n] in allowed_pieces
        ]
        if not match_lengths:
            return 0
        n_pieces, start = n_pieces + 1, start + max(match_lengths)
    return n_pieces


@settings(max_examples=300, deadline=None, database=None)
@given(
    VOCABULARY_STRATEGY,
    VOCABULARY_STRATEGY,
    st.lists(st.text("abé", min_size=1, max_size=12), max_size=20),
)
def test_automaton_counts_match_greedy_longest_match(opening, continuing, words):
    for single_chars in (frozenset(), frozenset("ab")):
        vocabulary = Vocabulary(opening | single_chars, continuing | single_chars)
        automaton = PieceAutomaton.build(vocabulary)
        for word in words:
            assert automaton.count(word.encode()) == reference_piece_count(
                word, vocabulary
            )


def test_token_counts_match_wordpiece_tokenizer(spark, small_tables):
    vocabulary = Vocabulary.load(queries.VOCABULARY_FILE)
    pieces = [
        "[UNK]",
        *vocabulary.opening,
        *(f"  {piece}" for piece in vocabulary.continuing),
    ]
    tokenizer = WordPiece(
        {piece: token_id for token_id, piece in enumerate(pieces)},
        unk_token="[UNK]",
        continuing_subword_prefix="  ",
    )
    assert index_by_key(
        queries.word_piece_counts(spark, small_tables), "n_tokens", key="doc_id"
    ) == {
        doc_id: sum(
            len(tokenizer.tokenize(word)) for word in WORD_PATTERN.findall(text)
        )
        for doc_id, text in read_column_by_doc_id(
            small_tables, "documents", "text"
        ).items()
    }


def test_count_tokens_handles_edge_cases(spark):
    vocabulary = Vocabulary.of(
        ["x", "##x", "##xxx", "on", "##e", "same", "!", "中", "##文"]
    )
    docs_df = with_conflicting_columns(
        documents(spark, EDGE_CASE_TEXTS * 2)
    ).withColumnRenamed("lang", "n_words")
    counts_df = count_tokens(docs_df, vocabulary)
    assert counts_df.columns == [*docs_df.columns, "n_tokens", "n_unknown"]
    assert "Exchange" not in get_query_plan(counts_df)
    for text, row in zip(
        EDGE_CASE_TEXTS * 2, counts_df.drop("text").collect(), strict=True
    ):
        piece_counts = [
            reference_piece_count(word, vocabulary)
            for word in WORD_PATTERN.findall(text or "")
        ]
        n_unknown = piece_counts.count(0)
        assert (row.n_words, row.n_tokens, row.n_unknown) == (
            len(piece_counts),
            sum(piece_counts) + n_unknown,
            n_unknown,
        )
    assert count_tokens(docs_df.limit(0), vocabulary).collect() == []


def test_vocabulary_loads_from_text_and_tokenizer_json_files(tmp_path):
    model = {"vocab": {"a": 0, "##b": 1}, "continuing_subword_prefix": "##"}
    (tmp_path / "pieces.json").write_text(json.dumps({"model": model}))
    (tmp_path / "pieces.txt").write_text("a\n##b\n")
    for filename in ("pieces.json", "pieces.txt"):
        assert Vocabulary.load(filename, str(tmp_path)) == Vocabulary(
            frozenset("a"), frozenset("b")
        )
    with pytest.raises(ValueError, match="continue"):
        Vocabulary.load("byte_bpe_50k.json")

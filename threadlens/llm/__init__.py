"""Operators that prepare a text corpus for language model training.

Most take a DataFrame of documents with a string column ``text`` and, where the result is keyed, an
integer ``doc_id``. The rest take a DataFrame of embeddings, as described in
:mod:`threadlens.llm.vectors`. Unless an operator documents otherwise:

- null text is treated as an empty string, and text is never truncated;
- there is one output row per input row, even with duplicate rows, duplicate ids or null ids;
- empty input produces an empty result with the usual schema;
- other columns are never read. Operators that return their input pass them through, except that
  an output column overwrites an input column of the same name.

Nothing else in the library imports this package.
"""

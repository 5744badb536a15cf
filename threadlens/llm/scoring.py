"""Distributed counting and scoring for language models that may not fit on a single machine.

A model splits a text into events, such as words or bytes with their context, and the text's log
probability is the sum over its events. The model remains a distributed table. Common events, those
above a fixed relative frequency, are broadcast and scored map-side. Only the rare events, roughly
the same fraction of a text at any corpus size, are shuffled to join with the table. This split
affects performance but never the scores.

Very long texts are processed in chunks, with one row per chunk until the final aggregation.
"""

from collections.abc import Callable, Iterator, Mapping
from functools import partial, reduce
from itertools import zip_longest
from typing import NamedTuple, Protocol

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    explode,
    first,
    lit,
    monotonically_increasing_id,
    struct,
    zeroifnull,
)

from threadlens.llm.batches import (
    arrow_type,
    slice_by_bytes,
    make_struct_array,
    sum_segments,
    sanitize_text,
)
from threadlens.support.scratch import materialize
from threadlens.support.workers import ship_package

# An event is common if its relative frequency exceeds 1/N, so at most N events can qualify.
MAX_COMMON_EVENTS = 2**22
# Partial counts a task buffers before merging them. The result is flushed if it is still large.
MAX_PENDING_COUNTS = 2**20
SUM_FIELDS = ("n_events", "n_known", "log10_p")

# Yields the events of a batch of texts and the offsets that delimit each text's events. A single
# text larger than the batch byte limit yields several chunks, with each event in exactly one.
Splitter = Callable[[pa.Array], Iterator[tuple[pa.Array, np.ndarray]]]


class LanguageModel(Protocol):
    """Model interface required by :func:`score_texts`."""

    @property
    def splitter(self) -> Splitter:
        """Function that splits texts into events."""

    def seen_events(self) -> DataFrame:
        """Return training events of bounded size, as ``event``, its count ``n`` and ``log10_p``."""

    def price(self, events: DataFrame) -> DataFrame:
        """Add ``log10_p`` and ``known`` (seen in training) to rows of ``row`` and ``event``."""


def count_events(docs: DataFrame, splitter: Splitter, event_type: str) -> DataFrame:
    """Return each ``event`` in ``docs`` with its count ``n``, pre-aggregated before the shuffle."""
    ship_package(docs.sparkSession)
    return (
        docs.select(sanitize_text())
        .mapInArrow(partial(_count, splitter=splitter), f"event {event_type}, n bigint")
        .groupBy("event")
        .agg(F.sum("n").alias("n"))
    )


def score_texts(
    docs: DataFrame,
    models: Mapping[str, LanguageModel],
    common_events: int = MAX_COMMON_EVENTS,
) -> DataFrame:
    """Return ``doc_id`` and one score struct per model for each row, scanning the texts once.

    Each struct has ``n_events``, ``n_known`` (events seen in training) and ``log10_p``, the log
    probability of the whole text. An empty or null text has a single end-of-text event. At most
    ``common_events`` events are broadcast per model.
    """
    spark = docs.sparkSession
    ship_package(spark)
    common = {
        name: _CommonEvents.of(model, common_events) for name, model in models.items()
    }
    texts = docs.select(
        monotonically_increasing_id().alias("row"), "doc_id", sanitize_text()
    )
    result_cols = (
        lit(None).cast(events.layout).alias(name) for name, events in common.items()
    )
    score_fn = partial(_score_pieces, common=spark.sparkContext.broadcast(common))
    chunk_scores = texts.mapInArrow(
        score_fn, texts.select("row", "doc_id", *result_cols).schema.toNullable()
    )
    chunk_scores = materialize(chunk_scores, "scores")

    def score_rare_events(name: str) -> DataFrame:
        events = chunk_scores.select("row", explode(col(name)["rare"]).alias("event"))
        fields = (
            lit(0).alias("n_events"),
            col("known").cast("bigint").alias("n_known"),
            "log10_p",
        )
        return models[name].price(events).select("row", struct(*fields).alias(name))

    def sum_scores(name: str) -> Column:
        return struct(
            *(F.sum(col(name)[field]).alias(field) for field in SUM_FIELDS)
        ).alias(name)

    partial_scores = [
        chunk_scores.withColumns(
            {name: col(name).dropFields("rare") for name in models}
        )
    ]
    partial_scores += map(score_rare_events, models)
    return (
        reduce(partial(DataFrame.unionByName, allowMissingColumns=True), partial_scores)
        .groupBy("row")
        .agg(
            first("doc_id", ignorenulls=True).alias("doc_id"), *map(sum_scores, models)
        )
        .drop("row")
    )


class _CommonEvents(NamedTuple):
    """Broadcast lookup table of a model's common events.

    ``prices`` holds their log probabilities, followed by a 0 that is used for all other events.
    """

    splitter: Splitter
    events: pa.Array
    prices: np.ndarray
    layout: str
    result_type: pa.DataType

    @classmethod
    def of(cls, model: LanguageModel, limit: int) -> "_CommonEvents":
        seen = model.seen_events()
        [total] = seen.agg(zeroifnull(F.sum("n"))).first()
        common = (
            seen.filter(col("n") > total // limit).select("event", "log10_p").toArrow()
        )
        event_type = seen.schema["event"].dataType.simpleString()
        schema = f"struct<n_events: bigint, n_known: bigint, log10_p: double, rare: array<{event_type}>>"
        events = common["event"].combine_chunks()
        log_probs = common["log10_p"].to_numpy()
        return cls(
            model.splitter,
            events,
            np.append(log_probs, 0.0),
            schema,
            arrow_type(schema),
        )

    def score(self, texts: pa.Array) -> Iterator[pa.Array]:
        """For each chunk of ``texts``, yield the common-event sums and the ``rare`` events."""
        for events, offsets in self.splitter(texts):
            # Build the hash table on this batch's distinct events, as there are fewer of them than
            # common events.
            encoded = events.dictionary_encode()
            matches = pc.index_in(
                self.events, encoded.dictionary.cast(self.events.type)
            )
            lookup_idx = np.full(len(encoded.dictionary), len(self.events), np.int32)
            lookup_idx[matches.drop_null().to_numpy()] = np.flatnonzero(
                matches.is_valid()
            )
            lookup_idx = lookup_idx[encoded.indices.to_numpy()]
            rare_idx = np.flatnonzero(lookup_idx == len(self.events))
            rare_offsets = np.searchsorted(rare_idx, offsets)
            yield make_struct_array(
                n_events=np.diff(offsets),
                n_known=np.diff(offsets - rare_offsets),
                log10_p=sum_segments(self.prices[lookup_idx], offsets),
                rare=pa.ListArray.from_arrays(rare_offsets, events.take(rare_idx)),
            ).cast(self.result_type)


def _score_pieces(
    batches: Iterator[pa.RecordBatch], common: Broadcast
) -> Iterator[pa.RecordBatch]:
    """Yield one row per text chunk, padding with nulls for models that produce fewer chunks."""
    column_names = ["row", "doc_id", *common.value]
    models = common.value.values()
    for batch in batches:
        start = 0
        for texts in slice_by_bytes(batch[2]):
            key_cols = batch.slice(start, len(texts)).columns[:2]
            start += len(texts)
            for results in zip_longest(*(model.score(texts) for model in models)):
                result_cols = (
                    (
                        pa.nulls(len(texts), model.result_type)
                        if result is None
                        else result
                    )
                    for model, result in zip(models, results)
                )
                yield pa.record_batch([*key_cols, *result_cols], column_names)


def _count(
    batches: Iterator[pa.RecordBatch], splitter: Splitter
) -> Iterator[pa.RecordBatch]:
    pending = []
    for texts in (
        text_slice for batch in batches for text_slice in slice_by_bytes(batch[0])
    ):
        for events, _ in splitter(texts):
            pending.append(pa.table(pc.value_counts(events).flatten(), ["event", "n"]))
            if sum(map(len, pending)) > MAX_PENDING_COUNTS:
                pending = [_merge_counts(pending)]
                if len(pending[0]) > MAX_PENDING_COUNTS // 2:
                    yield from pending.pop().to_batches()
    if pending:
        yield from _merge_counts(pending).to_batches()


def _merge_counts(counts: list[pa.Table]) -> pa.Table:
    combined = pa.concat_tables(counts)
    encoded = combined["event"].combine_chunks().dictionary_encode()
    totals = np.zeros(len(encoded.dictionary), np.int64)
    np.add.at(totals, encoded.indices.to_numpy(), combined["n"].to_numpy())
    return pa.table({"event": encoded.dictionary, "n": totals})

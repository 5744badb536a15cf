"""PII detection by bootstrapping from context patterns (Agichtein and Gravano, 2000).

Mentions that match a known format are the seeds. The words around a mention form its patterns, and
patterns and identifiers form a bipartite graph. A pattern is trusted if most of its identifiers are
known to be of one kind, and an identifier with no known format is accepted if it occurs in trusted
patterns. Accepted identifiers count as evidence for more patterns in the next round.

Occurrences are deduplicated, so a page that is copied a million times counts only once.
"""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_position,
    coalesce,
    col,
    collect_list,
    concat,
    count,
    explode,
    inline,
    lit,
    max_by,
    sha2,
    size,
    sort_array,
    struct,
    transform,
    zeroifnull,
)

from threadlens.llm import mentions, spans
from threadlens.llm.tables import temp_column_name, materialize_with_row_id
from threadlens.support.scratch import materialize
from threadlens.support.skew import lookup_join

SPAN_BYTES = 64


@dataclass(frozen=True)
class BootstrapConfig:
    """Thresholds for trusting patterns and accepting identifiers.

    A pattern's precision for a kind is the total confidence of its identifiers of that kind,
    divided by its identifier count plus ``doubt``, a smoothing term that penalizes rare patterns.
    A pattern is trusted if its precision is at least ``min_precision``. An identifier's confidence
    is the best trusted precision in each of its distinct contexts, averaged over those contexts, so
    a ubiquitous token is not accepted because of one chance match. An identifier is accepted if its
    confidence is at least ``min_confidence``.
    """

    rounds: int = 3
    min_precision: float = 0.6
    min_confidence: float = 0.3
    doubt: float = 2.0

    def __post_init__(self):
        if self.min_precision <= 0.5:
            raise ValueError(
                "min_precision must be above 0.5, so that a pattern has one kind"
            )

    def discover(self, mentions_df: DataFrame) -> DataFrame:
        """Return the ``identifier``, ``kind`` and ``confidence`` of each accepted candidate.

        ``mentions_df`` has one row per mention. Ties between kinds are resolved in favor of the
        kind that sorts last by name.
        """
        occurrences = materialize(
            mentions_df.select("identifier", "kind", "patterns").distinct(), "uses"
        )
        agg_exprs = F.max("kind").alias("seed"), count("*").alias("n_uses")
        identifiers = materialize(
            occurrences.groupBy("identifier").agg(*agg_exprs), "identifiers"
        )
        seeds = identifiers.filter(col("seed").isNotNull()).select(
            "identifier", col("seed").alias("kind"), lit(1.0).alias("confidence")
        )
        edges = occurrences.select(
            "identifier", explode("patterns").alias("pattern")
        ).distinct()
        edges = materialize(edges, "edges")

        accepted, confidence_sum = seeds.limit(0), 0.0
        for _ in range(self.rounds):
            trusted = materialize(
                self._trusted(edges, seeds.union(accepted)), "patterns"
            )
            accepted = materialize(
                self._accepted(occurrences, identifiers, trusted), "accepted"
            )
            # Confidences never decrease, so an unchanged sum indicates convergence.
            previous_sum, [confidence_sum] = (
                confidence_sum,
                accepted.agg(zeroifnull(F.sum("confidence"))).first(),
            )
            if confidence_sum - previous_sum < 1e-9:
                break
        return accepted

    def _trusted(self, edges: DataFrame, known_identifiers: DataFrame) -> DataFrame:
        return (
            lookup_join(edges, known_identifiers, "identifier", spread_by="pattern")
            .groupBy("pattern", "kind")
            .agg(F.sum("confidence").alias("votes"), count("*").alias("n"))
            .groupBy("pattern")
            .agg(
                max_by("kind", "votes").alias("kind"),
                (F.max("votes") / (F.sum("n") + self.doubt)).alias("precision"),
            )
            .filter(col("precision") >= self.min_precision)
        )

    def _accepted(
        self, occurrences: DataFrame, identifiers: DataFrame, trusted: DataFrame
    ) -> DataFrame:
        candidates = occurrences.filter(col("kind").isNull()).select(
            "identifier", "patterns", explode("patterns").alias("pattern")
        )
        return (
            lookup_join(candidates, trusted, "pattern", "inner", spread_by="identifier")
            .groupBy("identifier", "kind", "patterns")
            .agg(F.max("precision").alias("precision"))
            .groupBy("identifier", "kind")
            .agg(F.sum("precision").alias("support"))
            .groupBy("identifier")
            .agg(F.max(struct("support", "kind")).alias("best"))
            .join(identifiers.filter(col("seed").isNull()), "identifier")
            .withColumn("confidence", col("best.support") / col("n_uses"))
            .filter(col("confidence") >= self.min_confidence)
            .select("identifier", "best.kind", "confidence")
        )


def find_personal_data(
    docs: DataFrame, bootstrap: BootstrapConfig = BootstrapConfig()
) -> DataFrame:
    """Return ``doc_id`` and the span arrays ``certain``, ``inferred`` and ``spans`` for each row.

    ``certain`` holds format matches for email addresses, IP addresses, card numbers and phone
    numbers, which may overlap. ``inferred`` holds the spans added by bootstrapping, labelled with
    the kind of their seeds. ``spans`` holds both, plus card and phone numbers adjacent to other
    digits, which are also used as seeds. Each array is sorted by kind, in the order listed here,
    and then by start offset. An empty or null text has no spans.
    """
    return _with_spans(docs.select("doc_id", "text"), bootstrap)


def redact(
    docs: DataFrame,
    bootstrap: BootstrapConfig = BootstrapConfig(),
    template: str = "[{kind}]",
    also: Sequence[spans.SpanFinder] = (),
) -> DataFrame:
    """Replace every PII span in the ``text`` column of ``docs`` with ``template``.

    All rows and other columns are preserved, and texts without spans, including nulls, are
    unchanged. Spans from the finders in ``also`` are replaced in the same pass, so that one
    replacement cannot split another span.

    Format matches are recomputed during the rewrite. Only the much rarer inferred spans are joined
    back, and texts are not shuffled as long as those can be broadcast. The join key is the hash of
    the text, so ids may be null or duplicated.
    """
    hash_col = temp_column_name()
    inferred_col = temp_column_name()
    hashed_docs = docs.withColumn(hash_col, sha2("text", 256))
    spans_by_hash = materialize(
        _with_spans(hashed_docs.select(hash_col, "text"), bootstrap)
        .filter(size("inferred") > 0)
        .select(hash_col, col("inferred").alias(inferred_col))
        .distinct(),
        "redactions",
    )
    prefilters, finders = zip(
        spans.SpanFinder(mentions.PREFILTER_PATTERN, mentions.find_format_matches),
        *also
    )

    def find_all(text: str) -> list:
        return [span for finder in finders for span in finder(text)]

    redacted_text = spans.replace(
        col("text"), col(inferred_col), template, "|".join(prefilters), find_all
    )
    span_bytes = SPAN_BYTES * size(inferred_col)
    return (
        lookup_join(
            hashed_docs,
            spans_by_hash,
            hash_col,
            spread_by="doc_id",
            value_bytes=span_bytes,
            few_match=True,
        )
        .withColumn("text", redacted_text)
        .drop(hash_col, inferred_col)
    )


def _with_spans(docs: DataFrame, bootstrap: BootstrapConfig) -> DataFrame:
    """Replace the ``text`` column with the ``certain``, ``inferred`` and ``spans`` arrays."""
    mentions_expr = spans.search(
        "text",
        mentions.PREFILTER_PATTERN,
        mentions.find_mentions,
        mentions.MENTION_SCHEMA,
    )
    scanned = materialize_with_row_id(
        docs.withColumn("mentions", mentions_expr).drop("text"), "mentions"
    )
    mentions_df = scanned.select("row", inline("mentions"))
    candidates = mentions_df.filter(col("kind").isNull()).drop("kind")
    inferred = (
        lookup_join(
            candidates,
            bootstrap.discover(mentions_df),
            "identifier",
            "inner",
            spread_by="row",
        )
        .groupBy("row")
        .agg(collect_list(struct("kind", "start", "end")).alias("inferred"))
    )
    seeds = spans.filter_by_kind(col("mentions"), list(mentions.FORMATS))
    return (
        scanned.withColumn(
            "certain",
            _mentions_to_spans(F.filter(seeds, lambda seed: ~seed["crowded"])),
        )
        .join(inferred, "row", "left")
        .withColumn("inferred", _sort_spans(coalesce("inferred", array())))
        .withColumn("spans", _sort_spans(concat(_mentions_to_spans(seeds), "inferred")))
        .drop("row", "mentions")
    )


def _mentions_to_spans(mention_array: Column) -> Column:
    return transform(
        mention_array,
        lambda mention: mention.dropFields("crowded", "identifier", "patterns"),
    )


def _sort_spans(span_array: Column) -> Column:
    def with_rank(span: Column) -> Column:
        rank = array_position(lit(list(mentions.FORMATS)), span["kind"])
        return struct(rank.alias("rank"), span.alias("span"))

    return sort_array(transform(span_array, with_rank))["span"]

"""Predefined queries that apply each operator to a full ``documents`` or ``embeddings`` table.

Each query takes ``(spark, sf_dir)``, where ``sf_dir`` is a directory of Parquet tables.
"""

import math

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    col,
    crc32,
    lit,
    lower,
    lpad,
    posexplode,
    sha2,
    size,
)

from threadlens.llm import mentions, secrets, spans
from threadlens.llm.decontamination import Decontaminator
from threadlens.llm.embedding_dedup import embedding_groups
from threadlens.llm.hard_negatives import mine_hard_negatives
from threadlens.llm.language_id import LanguageIdentifier
from threadlens.llm.mixing import budget_report, word_count
from threadlens.llm.pii import find_personal_data
from threadlens.llm.ppm import PpmModel
from threadlens.llm.quality import QualityClassifier
from threadlens.llm.recipes import STANDARD_RECIPE, standard_mixture, with_domain
from threadlens.llm.scoring import score_texts
from threadlens.llm.simhash import near_duplicate_groups
from threadlens.llm.token_counts import count_tokens
from threadlens.llm.unigram import UnigramModel
from threadlens.llm.vocabulary import Vocabulary
from threadlens.llm.whitening import Whitener
from threadlens.support.skew import repartition_to_cores

GOOD_QUALITY_SCORE = 0.7
VOCABULARY_FILE = "piece_bpe_32k.model"
IDS_PER_ANCHOR = 100
# Offset that keeps the quantized values of typical embeddings positive.
ZERO_POINT = 1_000_000


def table(spark: SparkSession, sf_dir: str, name: str) -> DataFrame:
    """Read the Parquet table ``name`` from ``sf_dir``."""
    return spark.read.parquet(f"{sf_dir}/{name}.parquet")


def quality_scores(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Predict each document's probability of good quality, training on 75% of the labels."""
    docs = table(spark, sf_dir, "documents")
    held_out = _is_held_out(4, 2)
    labels = (
        table(spark, sf_dir, "labels").filter(~held_out).select("doc_id", "quality")
    )
    predicted = (col("score") >= GOOD_QUALITY_SCORE).cast("int")
    scored = QualityClassifier.fit(docs, labels=labels).score(
        repartition_to_cores(docs)
    )
    return scored.select("doc_id", held_out, "score", predicted.alias("predicted"))


def document_languages(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Predict each document's language, training on two thirds of the documents."""
    docs = _load_documents(spark, sf_dir)
    held_out = _is_held_out(3, 1)
    predictions = LanguageIdentifier.fit(docs.filter(~held_out)).identify(docs)
    return predictions.select("doc_id", held_out, "lang_pred", "score", "rejected")


def word_piece_counts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Count each document's greedy word piece tokens, using a vocabulary in ``TOKENIZER_DIR``."""
    token_counts = count_tokens(
        _load_documents(spark, sf_dir), Vocabulary.load(VOCABULARY_FILE)
    )
    return token_counts.select("doc_id", "n_words", "n_tokens", "n_unknown")


def simhash_groups(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each document's SimHash and the smallest id among its near duplicates."""
    hex_fingerprint = lower(lpad(F.hex("fingerprint"), 16, "0"))
    return near_duplicate_groups(_load_documents(spark, sf_dir)).withColumn(
        "fingerprint", hex_fingerprint
    )


def source_mixture(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the standard mixture, with one row per document and epoch in which it is sampled."""
    return standard_mixture(table(spark, sf_dir, "documents")).select(
        "doc_id",
        "domain",
        "lang",
        "source",
        "epoch",
        "ticket",
        word_count().alias("n_tokens"),
    )


def mixture_budget_report(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Report available, target, requested and sampled tokens per leaf of the standard mixture."""
    report = budget_report(
        with_domain(table(spark, sf_dir, "documents")), STANDARD_RECIPE
    )
    levels = enumerate(STANDARD_RECIPE.levels)
    level_cols = (col("path")[depth].alias(level.column) for depth, level in levels)
    return report.select(*level_cols, "*").drop("path")


def language_model_scores(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each document's log probability under PPM and unigram models fit on an 80% split."""
    docs = _load_documents(spark, sf_dir)
    held_out = _is_held_out(5, 1)
    train_docs = docs.filter(~held_out)
    unigram_model = UnigramModel.fit(train_docs)
    return score_texts(
        docs, {"words": unigram_model, "bytes": PpmModel.fit(train_docs)}
    ).select(
        "doc_id",
        held_out,
        col("words.n_events").alias("n_tokens"),
        "words.n_known",
        lit(unigram_model.n_tokens).cast("bigint").alias("train_tokens"),
        col("words.log10_p").alias("base_score"),
        col("bytes.log10_p").alias("score"),
        (-math.log2(10) * col("bytes.log10_p") / col("bytes.n_events")).alias(
            "bits_per_byte"
        ),
    )


def secret_findings(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Scan each document for secrets, treating it as a repository owned by its source."""
    findings = col("findings")
    kinds = list(secrets.FORMATS)

    def count_by_verdict(verdict: str) -> Column:
        matches = F.filter(findings, lambda finding: finding["verdict"] == verdict)
        return size(matches).cast("bigint").alias(f"n_{verdict}")

    return secrets.scan_secrets(_load_documents(spark, sf_dir)).select(
        "doc_id",
        *_span_summary(spans.filter_by_kind(findings, kinds), findings, kinds),
        count_by_verdict("live"),
        count_by_verdict("example"),
    )


def personal_data(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Summarize each document's PII: known-format matches and the spans inferred from them."""
    return find_personal_data(_load_documents(spark, sf_dir)).select(
        "doc_id",
        *_span_summary(col("certain"), col("spans"), list(mentions.FORMATS)),
        size("inferred").cast("bigint").alias("n_inferred"),
    )


def benchmark_overlap(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Count each document's words that overlap benchmark passages and summarize matched items."""
    overlaps = Decontaminator.of(table(spark, sf_dir, "benchmark")).find(
        _load_documents(spark, sf_dir)
    )
    return overlaps.select(
        "doc_id",
        "n_words",
        "n_hit",
        size("item_ids").cast("bigint").alias("n_items"),
        sha2(array_join("item_ids", ","), 256).alias("items_sha256"),
        (col("n_hit") > 0).alias("contaminated"),
    )


def training_triples(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Mine five positives for every hundredth embedding and five hard negatives per positive."""
    return mine_standard_triples(table(spark, sf_dir, "embeddings"))


def mine_standard_triples(embeddings: DataFrame) -> DataFrame:
    """Mine triples as in :func:`training_triples` from any table of labelled embeddings."""
    return mine_hard_negatives(embeddings, col("vec_id") % IDS_PER_ANCHOR == 0)


def embedding_duplicates(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each embedding's near-duplicate count and the smallest id in its group."""
    return embedding_groups(table(spark, sf_dir, "embeddings"))


def whitened_embeddings(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each embedding's whitened coordinates along the first 16 principal components."""
    embeddings = table(spark, sf_dir, "embeddings").select("vec_id", "embedding")
    model = Whitener.fit(embeddings, zero_point=ZERO_POINT)
    explained_variance = lit(model.explained.tolist()).cast("array<double>")
    return (
        model.transform(embeddings)
        .select(
            "vec_id", "deviation", posexplode("whitened").alias("place", "whitened")
        )
        .select(
            "vec_id",
            (col("place") + 1).alias("component"),
            lit(model.n).cast("bigint").alias("n"),
            "deviation",
            "whitened",
            explained_variance[col("place")].alias("explained"),
            lit(model.identity_error).alias("identity_error"),
        )
    )


def _load_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    return repartition_to_cores(table(spark, sf_dir, "documents"))


def _is_held_out(n_folds: int, fold: int) -> Column:
    return (crc32(col("doc_id").cast("string")) % n_folds == fold).alias("held_out")


def _span_summary(
    base_spans: Column, all_spans: Column, kinds: list[str]
) -> list[Column]:
    """Return per-kind counts and a digest of ``base_spans``, plus ``all_spans`` as a string."""
    return [
        *(
            size(spans.filter_by_kind(base_spans, [kind]))
            .cast("bigint")
            .alias(f"n_{kind}")
            for kind in kinds
        ),
        sha2(spans.format_spans(base_spans), 256).alias("base_sha256"),
        spans.format_spans(all_spans).alias("spans"),
    ]

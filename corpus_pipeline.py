"""Five-stage pipeline that turns raw documents into a training data mixture.

Each stage takes ``(spark, docs, sf_dir)``, where ``docs`` is the previous stage's output and
``sf_dir`` is the input table directory. Every stage but the last preserves its input columns,
including any extra ones. All stages accept empty input and process texts without truncation.

When run as a script, it checkpoints each stage's output and resumes after an interruption.
"""

import argparse
from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, count, length, lit, zeroifnull

from threadlens.llm.decontamination import Decontaminator
from threadlens.llm.language_id import UNDETERMINED, LanguageIdentifier
from threadlens.llm.pii import redact
from threadlens.llm.queries import table
from threadlens.llm.recipes import standard_mixture
from threadlens.llm.secrets import CREDENTIAL_FINDER
from threadlens.llm.simhash import drop_near_duplicates
from threadlens.llm.tables import temp_column_name
from threadlens.session import build_session
from threadlens.sources.tables import VersionedTable
from threadlens.support.scratch import LoopTable, scratch_scope
from threadlens.support.skew import repartition_to_cores


def filter_by_language(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Fit a language identifier on the labels in ``docs`` and drop texts matching no language.

    Null texts and texts with no letters are also dropped. Duplicate rows are kept or dropped
    together. A null ``lang`` is filled with the prediction, with ties broken alphabetically. If no
    text is labelled, the corpus is treated as one language, ``und``, so only outliers are dropped.
    """
    docs = repartition_to_cores(docs)
    prediction_col = temp_column_name()
    identifier = LanguageIdentifier.fit(docs)
    if not identifier.languages:
        identifier = LanguageIdentifier.fit(docs.withColumn("lang", lit(UNDETERMINED)))
    accepted_df = identifier.accepted(docs, prediction_col)
    return accepted_df.withColumn("lang", coalesce("lang", prediction_col)).drop(
        prediction_col
    )


def deduplicate_documents(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the row with the lowest id in each near-duplicate group, and all rows with a null id.

    Null and empty texts form one group. If rows share the lowest id, the smallest text is kept.
    """
    return drop_near_duplicates(docs)


def drop_contaminated_documents(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents that contain a ``benchmark`` passage. Null and empty texts are kept.

    The check depends only on each row's text, so duplicate rows are kept or dropped together.
    """
    return Decontaminator.of(table(spark, sf_dir, "benchmark")).drop_documents(docs)


def redact_personal_data(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Replace PII and credentials with placeholders such as ``[email]`` and ``[secret]``.

    All rows are kept, including duplicates, and ``n_chars`` is recomputed. A null text stays null
    and keeps its ``n_chars``. Overlapping spans are merged and take the placeholder of the
    earliest, longest span.
    """
    n_chars = coalesce(length("text").cast("bigint"), "n_chars")
    return redact(docs, also=[CREDENTIAL_FINDER]).withColumn("n_chars", n_chars)


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Sample documents using the standard recipe, adding ``domain``, ``epoch`` and ``ticket``.

    An existing ``domain`` column is reused; existing ``epoch`` and ``ticket`` columns are
    overwritten. A null language or source is a separate node in the mixture. Null and empty texts
    count as zero tokens, texts are never truncated to fit a token budget, and duplicate rows rank
    equally and are sampled together.
    """
    return standard_mixture(docs)


STAGES = [
    ("language_id", filter_by_language),
    ("near_dedup", deduplicate_documents),
    ("decontamination", drop_contaminated_documents),
    ("pii", redact_personal_data),
    ("mixing", mix_sources),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on ``documents``, materializing each output as Parquet for the next stage."""
    docs = table(spark, sf_dir, "documents")
    checkpoint = LoopTable("corpus")
    for _, stage in STAGES:
        with scratch_scope(spark):
            docs = checkpoint.advance(stage(spark, docs, sf_dir))
    return docs


def build(spark: SparkSession, sf_dir: str, output: str) -> DataFrame:
    """Like :func:`run`, but persist each stage's output to the table ``output/<stage>``.

    Rerunning with the same ``output`` resumes from the first incomplete stage. Input changes are
    not detected, so use a separate ``output`` for each corpus.
    """
    docs = table(spark, sf_dir, "documents")
    resuming = True
    for name, stage in STAGES:
        checkpoint = VersionedTable(spark, f"{output}/{name}")
        resuming = resuming and checkpoint.exists()
        with scratch_scope(spark):
            docs = (
                checkpoint.read()
                if resuming
                else checkpoint.replace(stage(spark, docs, sf_dir))
            )
    return docs


def get_stage_sizes(spark: SparkSession, sf_dir: str, output: str) -> DataFrame:
    """Return row and character counts for the input (``step`` 0) and each :func:`build` stage."""
    stage_dfs = [("input", table(spark, sf_dir, "documents"))]
    stage_dfs += [
        (name, VersionedTable(spark, f"{output}/{name}").read()) for name, _ in STAGES
    ]
    agg_exprs = count("*").alias("n_rows"), zeroifnull(F.sum("n_chars")).alias(
        "n_chars"
    )
    size_dfs = (
        docs.select(lit(step).alias("step"), lit(name).alias("stage"), *agg_exprs)
        for step, (name, docs) in enumerate(stage_dfs)
    )
    return reduce(DataFrame.union, size_dfs).orderBy("step")


def main(argv: Sequence[str] | None = None) -> None:
    """Parse command-line arguments, run the pipeline and print each stage's output size."""
    parser = argparse.ArgumentParser(
        description="From raw documents to a training mixture."
    )
    parser.add_argument(
        "--tables", required=True, help="folder with documents and benchmark"
    )
    parser.add_argument("--output", required=True, help="gets one table per stage")
    args = parser.parse_args(argv)
    spark = build_session()
    build(spark, args.tables, args.output)
    get_stage_sizes(spark, args.tables, args.output).show()


if __name__ == "__main__":
    main()

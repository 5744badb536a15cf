"""Target data mixture used by the predefined query and the corpus pipeline."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col

from threadlens.llm.mixing import Level, Recipe, mix, translate

# Sources in each curated domain. All other sources map to the open web domain.
CURATED_SOURCES = {
    "books": ("src1", "src2", "src3"),
    "news": ("src4", "src5", "src6", "src7"),
}
OPEN_WEB_DOMAIN = "web"

# Sources within a domain and language are weighted equally so that no single source dominates.
STANDARD_RECIPE = Recipe(
    levels=(
        Level("domain", {OPEN_WEB_DOMAIN: 0.5, "books": 0.25, "news": 0.25}),
        Level("lang", {"en": 3.0}),
        Level("source"),
    ),
    corpus_share=0.8,
    max_epochs=2,
    seed=42,
)


def with_domain(docs: DataFrame) -> DataFrame:
    """Add a ``domain`` column derived from ``source``, keeping any existing non-null values.

    A null source maps to the open web domain.
    """
    source_to_domain = {
        source: name for name, sources in CURATED_SOURCES.items() for source in sources
    }
    existing_cols = [
        col(name).cast("string") for name in docs.columns if name.lower() == "domain"
    ]
    derived_domain = translate(col("source"), source_to_domain, OPEN_WEB_DOMAIN)
    return docs.withColumn("domain", coalesce(*existing_cols, derived_domain))


def standard_mixture(docs: DataFrame) -> DataFrame:
    """Add ``domain`` to ``docs`` and mix them using the standard recipe; see :func:`mixing.mix`."""
    return mix(with_domain(docs), STANDARD_RECIPE)

"""Mixing sources to target weights by hierarchical token budgets, in built-in functions only.

Documents are the contents of the leaves of a tree such as domain, language, source. The budget
flows down by weight. What a node cannot supply goes to its siblings, and only what a whole family
lacks goes to the siblings of its parent. Each leaf then plays its documents in seeded epochs until
its budget is spent.

All planning is done on token counts. Texts are neither sorted nor, while the plan is small enough
to broadcast, shuffled.
"""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field, replace

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_min,
    asc,
    call_function,
    coalesce,
    col,
    count,
    create_map,
    desc,
    explode,
    expr,
    floor,
    from_json,
    greatest,
    least,
    lit,
    log2,
    regexp_count,
    rint,
    sequence,
    struct,
    to_json,
    try_element_at,
    when,
    xxhash64,
    zeroifnull,
)

from threadlens.llm.tables import temp_column_name
from threadlens.support.scratch import materialize
from threadlens.support.skew import lookup_join

# With so many epochs a single token covers any budget.
UNLIMITED_EPOCHS = 2.0**63
# Siblings are dealt into bands by their capacity per weight, so many for each doubling of it.
BANDS_PER_DOUBLING = 1_024


def translate(value: Column, table: Mapping, other) -> Column:
    """``table[value]``, or ``other`` where ``value`` is null or not listed."""
    if not table:
        return lit(other)
    entries = create_map(*(lit(part) for entry in table.items() for part in entry))
    return coalesce(try_element_at(entries, value), lit(other))


def word_count(text: Column | str = "text") -> Column:
    """The words of a text between ASCII white space; 0 for null."""
    return zeroifnull(regexp_count(text, lit(r"\S+"))).cast("bigint")


@dataclass(frozen=True)
class Level:
    """One tier of the tree: a column, and the weight of each of its values among siblings.

    Null and unlisted values are nodes too and have the weight ``other``. A weight of 0 leaves a
    node out.
    """

    column: str
    weights: Mapping[str, float] = field(default_factory=dict)
    other: float = 1.0

    def __post_init__(self):
        if not all(
            0 <= weight < float("inf")
            for weight in (*self.weights.values(), self.other)
        ):
            raise ValueError(
                f"weights of {self.column} must be finite and not negative"
            )

    def weight(self, value: Column) -> Column:
        """The weight of the node that has ``value``."""
        return translate(value, self.weights, self.other).cast("double")


@dataclass(frozen=True)
class Recipe:
    """What a mixture should hold.

    Its size is ``total_tokens`` or, if that is not given, ``corpus_share`` times the tokens of the
    corpus. No leaf supplies more than ``max_epochs`` times its tokens, so the mixture is smaller
    if all leaves together run out.
    """

    levels: Sequence[Level]
    total_tokens: int | None = None
    corpus_share: float = 1.0
    max_epochs: float = 2.0
    seed: int = 0

    def __post_init__(self):
        if (
            not self.levels
            or min(self.total_tokens or 0, self.corpus_share, self.max_epochs) < 0
        ):
            raise ValueError("a recipe needs a level, and no negative size")

    def path(self) -> Column:
        """A document's values from the top level down."""
        return array(*(col(level.column).cast("string") for level in self.levels))

    def ticket(self, identity: Column, epoch: Column) -> Column:
        """A document's place in the seeded order of an epoch."""
        return xxhash64(lit(self.seed), epoch.cast("int"), identity)


def mix(docs: DataFrame, recipe: Recipe, tokens: Column | None = None) -> DataFrame:
    """The rows of ``docs``, once for each ``epoch`` (from 0) that plays them, with its ``ticket``.

    A leaf plays by ascending epoch and ticket, and stops after the document that reaches its
    budget. Tickets depend on ``doc_id`` and ``text`` but not on how rows are laid out. Repeated
    rows tie: they all count and are played or left together. ``tokens`` is a document's size, by
    default its words; null counts as 0. A leaf without tokens plays nothing.
    """
    key = temp_column_name()
    stop = temp_column_name()
    identity = _document_hash()
    stops = _compute_cutoffs(
        _compute_token_counts(docs, recipe, tokens), recipe
    ).select(col("leaf").alias(key), struct("epoch", "last").alias(stop))
    n_plays = _n_repeats(recipe, identity, col(stop)["epoch"], col(stop)["last"])
    return (
        lookup_join(
            docs.withColumn(key, to_json(recipe.path())), stops, key, spread_by=identity
        )
        .filter(n_plays > 0)
        .withColumn("epoch", explode(sequence(lit(0), n_plays - 1)))
        .withColumn("ticket", recipe.ticket(identity, col("epoch")))
        .drop(key, stop)
    )


def budget_report(
    docs: DataFrame, recipe: Recipe, tokens: Column | None = None
) -> DataFrame:
    """What :func:`mix` would give, per leaf, from one scan and without writing any text.

    A leaf has its ``path``, ``n_documents`` and ``tokens``. Its ``target`` follows from the weights
    alone, its ``budget`` is what it is asked for once shortages are shared out, and ``played`` is
    what the mixture holds of it. All three are 0 for a leaf without weight or without tokens.
    """
    sizes = _compute_token_counts(docs, recipe, tokens)
    n_plays = _n_repeats(recipe, col("identity"), col("epoch"), col("last"))
    leaves = materialize(
        lookup_join(
            sizes, _compute_cutoffs(sizes, recipe), "leaf", spread_by="identity"
        )
        .groupBy("leaf")
        .agg(
            count("*").alias("n_documents"),
            F.sum("tokens").alias("tokens"),
            zeroifnull(F.sum(n_plays * col("tokens"))).alias("played"),
        )
        .withColumn("path", from_json("leaf", "array<string>")),
        "leaves",
    )
    targets = allocate_budgets(leaves, replace(recipe, max_epochs=UNLIMITED_EPOCHS))
    targets = materialize(targets.withColumnRenamed("budget", "target"), "targets")
    return allocate_budgets(targets, recipe).select(
        "path", "n_documents", "tokens", "target", "budget", "played"
    )


def allocate_budgets(leaves: DataFrame, recipe: Recipe) -> DataFrame:
    """``leaves``, which have a ``path`` and their ``tokens``, with a ``budget`` of tokens each."""
    path = col("path")
    weights = [level.weight(path[depth]) for depth, level in enumerate(recipe.levels)]
    wanted = array_min(array(*weights)) > 0
    capacity = F.sum(when(wanted, col("tokens") * float(recipe.max_epochs)))
    size = recipe.total_tokens
    total = F.sum("tokens") * recipe.corpus_share if size is None else lit(size)

    def nodes(depth: int, measure: Column) -> DataFrame:
        return leaves.groupBy(F.slice(path, 1, depth).alias("path")).agg(measure)

    budgets = nodes(0, total.cast("double").alias("budget"))
    for depth, weight in enumerate(weights):
        children = (
            nodes(depth + 1, capacity.alias("capacity"))
            .filter(col("capacity") > 0)
            .withColumns({"parent": to_json(F.slice(path, 1, depth)), "weight": weight})
        )
        parents = budgets.select(to_json(path).alias("parent"), "budget")
        rates = materialize(compute_fill_rates(children, parents), "rates")
        share = least("capacity", col("rate") * col("weight")).alias("budget")
        budgets = lookup_join(children, rates, "parent", "inner", "path").select(
            "path", share
        )
    whole = zeroifnull(F.round("budget")).cast("bigint")
    return leaves.join(budgets, "path", "left").withColumn("budget", whole)


def compute_fill_rates(children: DataFrame, parents: DataFrame) -> DataFrame:
    """Water-filling: per ``parent``, the ``rate`` of tokens per weight that spends its ``budget``.

    A child gets its ``weight`` times that rate, or its whole ``capacity``. Siblings run out in
    order of capacity per weight. Each gives the rate that would hold if just those before it had
    run out, and the true rate is the largest of these.

    A family may have millions of sources. Those that run out together are added up first, and
    running totals are taken over bands and within each, so no task is given a whole family.
    """
    sums = [F.sum(name).alias(name) for name in ("capacity", "weight")]

    def on_reaching(step: str, *within: str) -> dict[str, Column]:
        """The ``budget`` left by earlier steps, and the weight that comes ``later``."""
        rising, falling = (
            Window.partitionBy(*within)
            .orderBy(order)
            .rowsBetween(Window.unboundedPreceding, -1)
            for order in (asc(step), desc(step))
        )
        return {
            "budget": col("budget") - zeroifnull(F.sum("capacity").over(rising)),
            "later": col("later") + zeroifnull(F.sum("weight").over(falling)),
        }

    steps = (
        children.groupBy("parent", (col("capacity") / col("weight")).alias("reach"))
        .agg(*sums)
        .withColumn("band", rint(log2("reach") * BANDS_PER_DOUBLING))
    )
    bands = (
        steps.groupBy("parent", "band")
        .agg(*sums)
        .join(parents.withColumn("later", lit(0.0)), "parent")
        .withColumns(on_reaching("band", "parent"))
        .drop("capacity", "weight")
    )
    return (
        steps.join(bands, ["parent", "band"])
        .withColumns(on_reaching("reach", "parent", "band"))
        .groupBy("parent")
        .agg(F.max(col("budget") / (col("weight") + col("later"))).alias("rate"))
    )


def _document_hash() -> Column:
    return xxhash64("doc_id", "text")


def _compute_token_counts(
    docs: DataFrame, recipe: Recipe, tokens: Column | None
) -> DataFrame:
    """The stored ``leaf``, ``identity`` and ``tokens`` of each row."""
    size = greatest(word_count() if tokens is None else tokens, lit(0)).cast("bigint")
    sizes = docs.select(to_json(recipe.path()), _document_hash(), size)
    return materialize(sizes.toDF("leaf", "identity", "tokens"), "sizes")


def _n_repeats(
    recipe: Recipe, identity: Column, final_epoch: Column, last_ticket: Column
) -> Column:
    """A document plays in every whole epoch, and in the final one if its ticket is reached."""
    return final_epoch + when(
        recipe.ticket(identity, final_epoch) <= last_ticket, 1
    ).otherwise(0)


def _compute_cutoffs(sizes: DataFrame, recipe: Recipe) -> DataFrame:
    """Per leaf: the first ``epoch`` that is not played whole, and its ``last`` ticket, if any.

    The tickets of a leaf of n documents are cut into about sqrt(n) ranges. Running totals over the
    ranges find the one in which the budget ends, and running totals within it the ticket, so no
    task sees more than about sqrt(n) rows of a leaf.
    """
    leaves = sizes.groupBy("leaf").agg(
        F.sum("tokens").alias("tokens"), count("*").alias("n")
    )
    leaves = materialize(
        leaves.withColumn("path", from_json("leaf", "array<string>")), "leaves"
    )
    plan = (
        allocate_budgets(leaves, recipe)
        .filter(col("budget") > 0)
        .select(
            "leaf",
            expr("budget div tokens").cast("int").alias("epoch"),
            (col("budget") % col("tokens")).alias("remaining"),
            (63 - floor(log2("n") / 2)).cast("int").alias("range_bits"),
        )
    )
    plan = materialize(plan, "budgets")
    ticket = recipe.ticket(col("identity"), col("epoch"))
    ticket_range = call_function("shiftright", ticket, col("range_bits"))

    def planned(table: DataFrame) -> DataFrame:
        return lookup_join(sizes, table, "leaf", "inner", spread_by="identity")

    ranges = materialize(_find_budget_cutoff(planned(plan), ticket_range), "ranges")
    tickets = _find_budget_cutoff(
        planned(ranges).filter(ticket_range == col("last")), ticket
    )
    stops = plan.select("leaf", "epoch").join(
        tickets.select("leaf", "last"), "leaf", "left"
    )
    return materialize(stops, "stops")


def _find_budget_cutoff(rows: DataFrame, position: Column) -> DataFrame:
    """Per leaf, the ``last`` position needed and the tokens ``remaining`` on reaching it."""
    before = F.sum("tokens").over(Window.partitionBy("leaf").orderBy("last")) - col(
        "tokens"
    )
    return (
        rows.groupBy("leaf", "epoch", "range_bits", "remaining", position.alias("last"))
        .agg(F.sum("tokens").alias("tokens"))
        .withColumn("remaining", col("remaining") - before)
        .filter(col("remaining").between(1, col("tokens")))
        .drop("tokens")
    )

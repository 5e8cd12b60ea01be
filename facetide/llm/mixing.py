"""Mix sources to target weights using capped water-filling.

Each source is allocated a share of the budget proportional to its weight, capped at ``max_epochs`` times its size.
Any excess is redistributed among the other sources by weight. Each source is then repeated for as many full epochs
as fit in its target, and the remainder is filled with a seeded sample of its documents.
"""

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass
from itertools import chain

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_repeat,
    coalesce,
    col,
    concat,
    count_if,
    create_map,
    explode,
    floor,
    get,
    greatest,
    least,
    lit,
    regexp_count,
    shiftright,
    struct,
    try_divide,
    try_subtract,
    when,
    xxhash64,
)

from facetide.llm.frames import doc_id, store, text_bytes
from facetide.operators.ordering import PRECEDING_WEIGHT, rank_within_groups
from facetide.operators.skew import join_side_table

# Adds a ``weight`` column to a DataFrame with one row per ``source``.
type Weights = Callable[[DataFrame], DataFrame]

_WORD_PATTERN = r"[^\x20\x09-\x0D]+"

# Number of leading sampling-hash bits used to bucket documents into slices. Only one slice per source is sorted.
_SLICE_BITS = 12


@dataclass(frozen=True)
class Mixture:
    """Mixing configuration. ``budget`` is a multiple of the corpus word count; ``seed`` controls partial-epoch sampling."""

    weights: Weights
    budget: float = 1.0
    max_epochs: float = 3.0
    seed: int = 0

    def __post_init__(self) -> None:
        if self.budget < 0 or self.max_epochs < 0:
            raise ValueError("budget and max_epochs must not be negative")


def named_weights(weights: Mapping[str, float], default: float = 0.0) -> Weights:
    """Return a function that assigns weights by source name. Unlisted and null sources get ``default``."""

    def add_weights(sources: DataFrame) -> DataFrame:
        entries = chain.from_iterable(
            (lit(name), lit(float(weight))) for name, weight in weights.items()
        )
        weight_map = create_map(*entries).cast("map<string,double>")
        return sources.withColumn(
            "weight", coalesce(weight_map[col("source")], lit(default))
        )

    return add_weights


def cyclic_weights(cycle: Sequence[float]) -> Weights:
    """Return a function that assigns weights from ``cycle`` round-robin to sources in code-point order, nulls last."""

    def add_weights(sources: DataFrame) -> DataFrame:
        ranked = rank_within_groups(
            sources.withColumns({"corpus": lit(0), "place": _source_key()}),
            ["corpus"],
            ["place"],
        )
        weight = get(
            lit([float(weight) for weight in cycle]),
            (col(PRECEDING_WEIGHT) % len(cycle)).cast("int"),
        )
        return ranked.select(*sources.columns, weight.alias("weight"))

    return add_weights


def count_repetitions(docs: DataFrame, mixture: Mixture) -> DataFrame:
    """Compute how many times each document appears in the mixture. Requires ``doc_id``, ``text`` and ``source``.

    Returns one row per input row with ``doc_id``, ``size`` (word count), the source's ``source_size`` and ``target``,
    and ``copies``. Each source's sampled word count is within half a document of its target. The result depends only
    on the data and the seed, not on row order or partitioning.

    Null text counts as zero words, and long text is not truncated. A null source is treated as a regular source.
    Sources with no words or no weight get zero copies. Rows with the same id, text and source share a sampling hash,
    so they count as one document in the bound above; rows with a null id are hashed by text. If the caps cannot
    accommodate the full budget, every weighted source is allocated its cap. Empty input returns an empty result.
    """
    doc_sizes = _measure_documents(docs)
    docs_with_plan = join_side_table(
        doc_sizes, _build_sampling_plan(doc_sizes, mixture), ["source_key"]
    )
    return docs_with_plan.select(
        "doc_id",
        "size",
        "source_size",
        "target",
        _repetition_count(mixture).alias("copies"),
    )


def mix(docs: DataFrame, mixture: Mixture) -> DataFrame:
    """Repeat each row of ``docs``, unchanged, the number of times given by ``count_repetitions``."""
    keyed_docs = docs.select(struct("*").alias("row"), _source_key(), _document_hash())
    docs_with_plan = join_side_table(
        keyed_docs,
        _build_sampling_plan(_measure_documents(docs), mixture),
        ["source_key"],
    )
    return docs_with_plan.select(
        "row", explode(array_repeat(lit(0), _repetition_count(mixture).cast("int")))
    ).select("row.*")


def allocate_targets(sources: DataFrame, budget: float, max_epochs: float) -> DataFrame:
    """Add a ``target`` column based on ``source_size`` and ``weight``. ``budget`` is a multiple of the total size.

    The water-filling level (words per unit of weight) is raised until no additional source reaches its cap. Only a
    few aggregates are collected to the driver, so this scales to any number of sources.
    """
    cap = col("source_size") * float(max_epochs)
    weight = greatest("weight", lit(0.0))
    level, prev_capped_count = 0.0, -1
    while True:
        is_capped = cap <= weight * level
        capped_count, remaining_budget, uncapped_weight = sources.agg(
            count_if(is_capped),
            F.sum("source_size") * budget
            - F.sum(when(is_capped, col("source_size")).otherwise(0)) * max_epochs,
            F.sum(when(~is_capped, weight)),
        ).first()
        if capped_count <= prev_capped_count or not uncapped_weight:
            return sources.withColumn("target", least(cap, weight * level))
        level = max(level, remaining_budget / uncapped_weight)
        prev_capped_count = capped_count


def _source_key() -> Column:
    """Build a non-null join key for ``source`` that sorts the null source last."""
    return coalesce(concat(lit("0"), col("source").cast("string")), lit("1")).alias(
        "source_key"
    )


def _document_hash() -> Column:
    return xxhash64(doc_id(), text_bytes()).alias("identity")


def _sampling_hash(mixture: Mixture) -> Column:
    return xxhash64("identity", lit(mixture.seed).cast("long"))


def _repetition_count(mixture: Mixture) -> Column:
    return col("epochs") + when(
        _sampling_hash(mixture) <= col("last_draw"), 1
    ).otherwise(0)


def _measure_documents(docs: DataFrame) -> DataFrame:
    word_count = regexp_count(text_bytes().cast("string"), lit(_WORD_PATTERN)).cast(
        "long"
    )
    source = col("source").cast("string")
    return store(
        docs.select(
            doc_id(),
            source.alias("source"),
            _source_key(),
            _document_hash(),
            word_count.alias("size"),
        )
    ).rows


def _build_sampling_plan(doc_sizes: DataFrame, mixture: Mixture) -> DataFrame:
    """Compute each source's size, target, full ``epochs`` and inclusive hash cutoff for an extra copy (``last_draw``)."""
    sources = store(
        doc_sizes.groupBy("source_key", "source").agg(
            F.sum("size").alias("source_size")
        )
    ).rows
    targets = allocate_targets(
        store(mixture.weights(sources)).rows, mixture.budget, mixture.max_epochs
    )
    full_epochs = targets.withColumn(
        "epochs", coalesce(floor(try_divide("target", "source_size")), lit(0))
    )
    remainders = full_epochs.select(
        "source_key", (col("target") - col("epochs") * col("source_size")).alias("rest")
    )
    cutoffs = _find_sampling_cutoffs(
        doc_sizes.select("source_key", "size", _sampling_hash(mixture).alias("draw")),
        remainders,
    )
    plan = full_epochs.join(cutoffs, "source_key", "left")
    return store(
        plan.select("source_key", "source_size", "target", "epochs", "last_draw")
    ).rows


def _find_sampling_cutoffs(hashed_docs: DataFrame, remainders: DataFrame) -> DataFrame:
    """Find each source's hash cutoff, where the cumulative document size is closest to its remainder (``rest``).

    Per-slice totals locate the slice containing the cutoff. Only that slice is sorted, so no task sorts a whole source.
    """

    def preceding_size(order_col: str) -> Column:
        return F.sum("size").over(
            Window.partitionBy("source_key").orderBy(order_col)
        ) - col("size")

    def find_cutoff_rows(totals: DataFrame, order_col: str) -> DataFrame:
        remaining = totals.withColumn("rest", col("rest") - preceding_size(order_col))
        return remaining.filter((col("rest") > 0) & (col("rest") <= col("size")))

    sliced_docs = hashed_docs.withColumn("slice", shiftright("draw", 64 - _SLICE_BITS))
    slice_totals = (
        sliced_docs.groupBy("source_key", "slice")
        .agg(F.sum("size").alias("size"))
        .join(remainders, "source_key")
    )
    cutoff_slices = store(find_cutoff_rows(slice_totals, "slice").drop("size")).rows
    candidates = join_side_table(
        sliced_docs, cutoff_slices, ["source_key", "slice"]
    ).filter(col("rest").isNotNull())
    cutoff_rows = find_cutoff_rows(
        candidates.groupBy("source_key", "rest", "draw").agg(
            F.sum("size").alias("size")
        ),
        "draw",
    )
    overshoots = 2 * col("rest") < col("size")
    return cutoff_rows.select(
        "source_key", try_subtract("draw", overshoots.cast("long")).alias("last_draw")
    )

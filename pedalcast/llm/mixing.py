"""Mix sources according to target weights, with a cap on the number of epochs per source."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pedalcast.llm.frames import (
    WHITESPACE,
    carried,
    skew_join_groups,
    restore_columns,
    text_or_empty,
    with_running_total,
)
from pedalcast.operators.ranking import with_row_numbers
from pedalcast.operators.sampling import SEED
from pedalcast.sources.folders import store


def word_count() -> Column:
    """Count the words in `text`, delimited by ASCII whitespace. Null text counts as 0."""
    return F.regexp_count(text_or_empty(), F.lit(f"[^{WHITESPACE}]+")).cast("long")


def assign_cyclic_weights(docs: DataFrame, weight_cycle: Sequence[float]) -> DataFrame:
    """Assign each `source` a `weight` by cycling through `weight_cycle`, in code point order with nulls last."""
    sources = with_row_numbers(
        docs.select("source").distinct(), [F.col("source").asc_nulls_last()]
    )
    weight = F.lit([float(weight) for weight in weight_cycle])[
        (F.col("position") - 1) % len(weight_cycle)
    ]
    return sources.select("source", weight.alias("weight"))


def mix_sources(
    docs: DataFrame,
    weights: DataFrame,
    budget_share: float = 1.0,
    max_epochs: int = 3,
    seed: int = SEED,
) -> DataFrame:
    """Compute the number of `copies` of each document for a budget of `budget_share` times the total `size`.

    Each `source` gets a `target` proportional to its `weight` in `weights`, capped at `max_epochs` times its
    `source_size`. Every document is included once per full epoch of its source. For the remaining partial epoch,
    documents are sampled in order of a hash of `seed` and `doc_id` until the total is closest to the target, so a
    source misses its target by at most half a document, regardless of partitioning.

    Null is treated as a regular source. A source with no positive weight or zero size gets no copies, and duplicate
    weights are summed. A null or negative size counts as 0. Rows of a source with the same id, or a null id, all
    count and are sampled together. Other columns are preserved unless their names collide with an output column.
    """
    sample_key = F.xxhash64(F.lit(seed), "doc_id").alias("lot")
    size = F.greatest(F.col("size").cast("long"), F.lit(0))
    sampling_units = store(
        docs.groupBy(_source_join_key(), sample_key).agg(
            F.sum(size).alias("size"), F.count("*").alias("count")
        )
    )
    positive_weights = weights.filter(F.nanvl("weight", F.lit(0.0)) > 0)
    source_weights = positive_weights.groupBy(_source_join_key()).agg(
        F.sum("weight").cast("double").alias("weight")
    )
    source_totals = sampling_units.groupBy("source_key").agg(
        F.sum("size").alias("source_size"), F.sum("count").alias("count")
    )
    sources = store(
        source_totals.join(source_weights, "source_key", "left").fillna({"weight": 0.0})
    )

    full_epochs = F.zeroifnull(F.floor(F.try_divide("target", "source_size")))
    targets = allocate_targets(sources, budget_share, max_epochs).withColumn(
        "epochs", full_epochs
    )
    remainder = F.col("target") - F.col("epochs") * F.col("source_size")
    running_totals = with_running_total(
        sampling_units.drop("count"), ["source_key"], F.col("size"), "before"
    )
    sample_cutoffs = (
        skew_join_groups(running_totals, targets, ["source_key"])
        .filter(F.col("before") + F.col("size") / 2 < remainder)
        .groupBy("source_key")
        .agg(F.max("lot").alias("last_lot"))
    )
    sampling_plan = store(targets.join(sample_cutoffs, "source_key", "left"))
    docs_with_plan = skew_join_groups(
        docs.select(carried(), _source_join_key(), sample_key),
        sampling_plan,
        ["source_key"],
    )
    copies = F.col("epochs") + F.when(F.col("lot") <= F.col("last_lot"), 1).otherwise(0)
    return restore_columns(
        docs_with_plan,
        source_size=F.col("source_size"),
        target=F.col("target"),
        copies=copies.cast("int"),
    )


def allocate_targets(
    sources: DataFrame, budget_share: float, max_epochs: int
) -> DataFrame:
    """Add each source's `target`, computed from its `source_size` and `weight` by capped water-filling.

    The level is the size allocated per unit of weight. Each iteration clamps the sources that reach their cap at
    the current level and redistributes the remaining budget among the others, until the level stops increasing.
    If every source is capped, the targets fall short of the budget.
    """
    cap = max_epochs * F.col("source_size").cast("double")
    weight = F.col("weight")
    level = 0.0
    while True:
        is_capped = weight * level >= cap
        remaining_budget = budget_share * F.sum("source_size") - F.sum(
            F.when(is_capped, cap).otherwise(0.0)
        )
        next_level = sources.agg(
            F.try_divide(remaining_budget, F.sum(F.when(~is_capped, weight)))
        ).first()[0]
        if next_level is None or next_level <= level:
            return sources.withColumn("target", F.least(weight * level, cap))
        level = next_level


def explode_copies(mixed_docs: DataFrame) -> DataFrame:
    """Repeat each row `copies` times, adding a 0-based `copy` index."""
    return mixed_docs.filter(F.col("copies") > 0).withColumn(
        "copy", F.explode(F.sequence(F.lit(0), F.col("copies") - 1))
    )


def _source_join_key() -> Column:
    """Build a null-safe join key by encoding `source` as a non-null string."""
    return F.coalesce(
        F.concat(F.lit("="), F.col("source").cast("string")), F.lit("")
    ).alias("source_key")

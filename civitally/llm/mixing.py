"""Mix sources to target weights using weighted fair queueing.

Each source is a queue of shuffled documents, repeated up to a maximum number of epochs. A
document's virtual finish time is its source's cumulative word count, including that document,
divided by the source's target. Sorting by finish time interleaves the sources so that every prefix
has the target proportions, and the result is truncated at the budget. Only ids and sizes are
sorted, never texts.
"""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from civitally.llm.corpus import WORD, coalesce_to_empty, row_key
from civitally.llm.joins import join_to_groups, replicate_rows
from civitally.operators.ordering import with_running_total
from civitally.sources.scratch import materialize

MAX_EPOCHS = 3


@dataclass(frozen=True)
class MixPlan:
    """A sampling plan for a weighted mix of sources.

    ``schedule`` has one row per document occurrence: its ``key``, ``size``, ``epoch``, virtual
    ``finish`` time and starting ``offset`` in words.
    """

    schedule: DataFrame
    _documents: DataFrame

    def per_document(self) -> DataFrame:
        """Return each input row's ``size``, source size, source target and sampled word count."""
        exploded_df = self._with_uses().withColumn(
            "twin", F.explode(F.sequence(F.lit(1), "rows"))
        )
        copies = F.floor(
            (F.col("uses") + F.col("rows") - F.col("twin")) / F.col("rows")
        )
        return exploded_df.select(
            F.col("key.id").alias("doc_id"),
            "size",
            "source_size",
            "target",
            (copies * F.col("size")).alias("taken"),
            copies.alias("copies"),
            F.col("queue.source").alias("source"),
        )

    def apply(self, docs: DataFrame) -> DataFrame:
        """Return the sampled documents with all columns, one row per scheduled occurrence."""
        copy_counts = self._with_uses().select(
            "key", "rows", F.col("uses").alias("copies")
        )
        return replicate_rows(docs, _key(), copy_counts)

    def _with_uses(self) -> DataFrame:
        use_counts = self.schedule.groupBy("key").agg(F.count("*").alias("uses"))
        return self._documents.join(use_counts, "key", "left").fillna({"uses": 0})


def assign_cyclic_weights(docs: DataFrame, weights: Sequence[float]) -> DataFrame:
    """Assign ``weights`` round-robin to the sources, sorted by code point with nulls last."""
    sort_key = F.struct(F.col("source").isNull().alias("last"), "source").alias("name")
    sources = (
        docs.select("source")
        .distinct()
        .select("source", sort_key, F.lit(1).alias("one"))
    )
    weight_index = (F.col("running") - 1) % len(weights)
    weight = F.lit([float(value) for value in weights])[weight_index.cast("int")]
    return _with_running_total(sources, "name", "one").select(
        "source", weight.alias("weight")
    )


def plan_mix(
    docs: DataFrame,
    weights: DataFrame,
    budget_fraction: float = 1.0,
    max_epochs: int = MAX_EPOCHS,
    seed: int = 0,
) -> MixPlan:
    """Plan a mix whose word budget is ``budget_fraction`` times the corpus word count.

    ``weights`` has ``source`` and ``weight`` columns. Each target is capped at ``max_epochs`` times
    the source size, and the excess is redistributed to the other sources by weight. Documents are
    never split, so each source ends within one document of its target. The plan is deterministic
    for the given rows and seed, and ties in finish time go to the smaller id.

    A null source is treated as its own source, and sources without a weight are not sampled. Null
    and empty texts have size 0 and are never sampled. Null ids and duplicate rows are handled like
    any other row. Other columns are ignored, and empty input produces an empty mix.
    """
    queue = F.struct("source").alias("queue")
    size = F.regexp_count(coalesce_to_empty(), F.lit(WORD)).cast("long").alias("size")
    doc_sizes = materialize(
        docs.select(_key(), queue, size)
        .groupBy("key", "queue", "size")
        .agg(F.count("*").alias("rows"))
        .withColumn("words", F.col("size") * F.col("rows"))
    )
    source_stats = materialize(
        doc_sizes.groupBy("queue")
        .agg(F.sum("words").alias("source_size"), F.count("*").alias("documents"))
        .join(
            weights.groupBy(queue).agg(F.sum("weight").alias("weight")), "queue", "left"
        )
        .withColumn("weight", F.greatest(F.col("weight").cast("double"), F.lit(0.0)))
    )
    targets = source_stats.withColumn(
        "target", _target_word_count(source_stats, budget_fraction, max_epochs)
    )

    def with_targets(df: DataFrame) -> DataFrame:
        return join_to_groups(df, targets, "queue", "documents", spread_by="key")

    shuffled_df = doc_sizes.withColumn(
        "lot", F.struct(F.xxhash64("key", F.lit(seed)), "key")
    )
    queued_df = with_running_total(
        shuffled_df.filter(F.col("size") > 0), ["queue"], "lot", "words"
    )
    occurrences = materialize(
        _expand_epochs_to_target(with_targets(queued_df), max_epochs)
    )
    budget = round(targets.agg(F.sum("target")).first()[0] or 0)
    ordered_df = _with_running_total(
        occurrences.withColumn("turn", F.struct("finish", "key")), "turn", "size"
    )
    schedule = ordered_df.filter(F.col("running") <= budget).select(
        *occurrences.columns, (F.col("running") - F.col("size")).alias("offset")
    )
    return MixPlan(schedule, with_targets(doc_sizes))


def _key() -> Column:
    return row_key("doc_id", coalesce_to_empty(), F.col("source"))


def _with_running_total(df: DataFrame, order_col: str, value_col: str) -> DataFrame:
    """Add a global running total using a range-partitioned sort."""
    return with_running_total(
        df.withColumn("all", F.lit(0)), ["all"], order_col, value_col
    )


def _target_word_count(
    source_stats: DataFrame, budget_fraction: float, max_epochs: int
) -> Column:
    """Compute each source's target word count by water-filling.

    Raises the words per unit of weight until the uncapped sources absorb the remaining budget.
    """
    cap = (F.col("source_size") * max_epochs).cast("double")
    words_per_weight, prev_num_capped = 0.0, -1
    while True:
        is_capped = cap <= F.col("weight") * words_per_weight
        total_words, num_capped, capped_words, uncapped_weight = source_stats.agg(
            F.sum("source_size"),
            F.count_if(is_capped),
            F.sum(F.when(is_capped, cap)),
            F.sum(F.when(~is_capped, F.col("weight"))),
        ).first()
        if num_capped <= prev_num_capped or not uncapped_weight:
            return F.least(cap, F.col("weight") * words_per_weight)
        words_per_weight = (
            budget_fraction * total_words - (capped_words or 0)
        ) / uncapped_weight
        prev_num_capped = num_capped


def _expand_epochs_to_target(queued_df: DataFrame, max_epochs: int) -> DataFrame:
    """Repeat documents across epochs, keeping occurrences that start before the source's target."""
    occurrence_index = F.explode(F.sequence(F.lit(0), F.col("rows") * max_epochs - 1))
    epoch = F.floor(F.col("use") / F.col("rows"))
    offset_in_epoch = (
        F.col("running") - F.col("words") + F.col("use") % F.col("rows") * F.col("size")
    )
    start = epoch * F.col("source_size") + offset_in_epoch
    finish_time = F.try_divide(start + F.col("size"), "target")
    within_target_df = queued_df.withColumn("use", occurrence_index).filter(
        start < F.col("target")
    )
    return within_target_df.select(
        "key", "size", epoch.alias("epoch"), finish_time.alias("finish")
    )

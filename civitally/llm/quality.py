"""Quality filtering by distribution divergence, using only native Spark expressions.

Natural text has stable distributions of character classes (letters, whitespace, punctuation) and of
its language's most common words. Lists, all-caps text, symbol noise and keyword stuffing do not. A
document is kept if both of its histograms are close, in Jensen-Shannon distance, to the reference
distributions for its language.
"""

import math
import string
from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from civitally.llm.corpus import WORD, coalesce_to_empty, split_words
from civitally.operators.joins import join_dimension
from civitally.operators.rows import with_computed
from civitally.sources.scratch import materialize

SYMBOLS = "[#*$%&|<>]"
# Whitespace and non-uppercase letters make up most normal text. Strip the ASCII ones first, listed
# explicitly: listed characters are matched by table lookup, while ranges and categories are not.
_PLAIN_ASCII = rf"[{string.ascii_lowercase} \t\n\x0B\f\r]+"
_PLAIN = r"[\p{Ll}\p{Lo}\p{Lm}\p{M}]+"
# Classes for the remaining characters: uppercase letters, digits, symbols and sentence punctuation.
_MARKED_CLASSES = [r"[\p{Lu}\p{Lt}]", r"\p{N}", SYMBOLS, r"[\p{P}&&[^#*%&]]"]
_POSITION_BITS = 32


@dataclass(frozen=True)
class QualityRules:
    """Thresholds that a document must meet to pass the quality filter.

    Distances range from 0 to 1 and are checked jointly: after dividing each by its threshold, the
    sum of their squares must not exceed 1.
    """

    min_words: int = 50
    max_repeat_percent: int = 50
    max_char_distance: float = 0.32
    max_word_distance: float = 0.36
    common_words: int = 24
    # Minimum corpus word count for a language to get its own reference distribution.
    min_reference_words: int = 2_000


def fit_references(docs: DataFrame, rules: QualityRules = QualityRules()) -> DataFrame:
    """Compute ``char_shares``, ``common_words`` and ``word_shares`` per language over all ``docs``.

    Character shares are medians across documents, so they are robust to a minority of low-quality
    texts. The row with a null ``lang`` holds corpus-wide character shares and no word statistics.
    """
    texts = docs.select(F.col("lang").cast("string"), coalesce_to_empty().alias("text"))
    doc_stats = _with_char_shares(texts).filter(F.col("word_chars") > 0)
    # Rounding limits each share to 1,001 distinct values, so the exact median uses bounded memory.
    class_indices = range(len(_MARKED_CLASSES) + 3)
    medians = F.array(
        *(F.median(F.round(F.col("char_shares")[i], 3)) for i in class_indices)
    )
    lang_rollup = F.explode(F.array_distinct(F.array("lang", F.lit(None))))
    lang_stats = (
        doc_stats.select("lang", "char_shares", F.size("words").alias("n_words"))
        .withColumn("lang", lang_rollup)
        .groupBy("lang")
        .agg(medians.alias("medians"), F.sum("n_words").alias("total"))
    )
    top_words = F.when(F.col("total") >= rules.min_reference_words, F.col("top"))
    return materialize(
        lang_stats.join(
            _get_top_words(texts, rules.common_words), "lang", "left"
        ).select(
            "lang",
            _normalise(F.col("medians")).alias("char_shares"),
            top_words["word"].alias("common_words"),
            _proportions_with_remainder(top_words["count"], F.col("total")).alias(
                "word_shares"
            ),
        )
    )


def assess_quality(
    docs: DataFrame,
    references: DataFrame | None = None,
    rules: QualityRules = QualityRules(),
) -> DataFrame:
    """Return each row's ``doc_id``, quality metrics, and ``base_failed`` and ``kept`` flags.

    A document fails the base rules if it is too short for meaningful histograms, or if too many of
    its words are in repeated trigrams. ``references`` default to those fitted on ``docs``. The word
    distance is corrected for sampling noise to avoid penalising short texts.

    A null or empty text has no words and fails. If ``lang`` is null or has no reference, only the
    character distribution is checked, against the corpus-wide reference. Texts are not truncated.
    Null ids and duplicate rows pass through, other columns are ignored, and empty input produces
    no rows.
    """
    return _compute_quality_metrics(
        docs, F.col("doc_id"), references, rules
    ).withColumnRenamed("row", "doc_id")


def drop_low_quality(
    docs: DataFrame,
    references: DataFrame | None = None,
    rules: QualityRules = QualityRules(),
) -> DataFrame:
    """Return the rows that pass ``assess_quality``, with all their columns."""
    return (
        _compute_quality_metrics(docs, F.struct("*"), references, rules)
        .filter("kept")
        .select("row.*")
    )


def jensen_shannon_distance(p: Column, q: Column) -> Column:
    """Return the distance between two probability arrays: 0 if equal, 1 if disjoint."""

    def kl_term(prob: Column, other_prob: Column) -> Column:
        return F.when(prob == 0, 0.0).otherwise(
            prob * F.log2(2 * prob / (prob + other_prob))
        )

    divergence = (
        _array_sum(F.zip_with(p, q, lambda a, b: kl_term(a, b) + kl_term(b, a))) / 2
    )
    return F.sqrt(F.abs(divergence))


def _compute_quality_metrics(
    docs: DataFrame,
    passthrough_col: Column,
    references: DataFrame | None,
    rules: QualityRules,
) -> DataFrame:
    if references is None:
        references = fit_references(docs, rules)
    texts = docs.select(
        passthrough_col.alias("row"),
        F.col("lang").cast("string"),
        coalesce_to_empty().alias("text"),
    )
    texts = _with_reference(texts, references)
    texts = _with_reported_counts(_with_char_shares(texts))
    texts = _with_repeat_words(_with_word_shares(texts, rules))
    metrics = {
        "n_words": F.size("words").cast("long"),
        "char_distance": jensen_shannon_distance(
            F.col("char_shares"), F.col("usual_chars")
        ),
        "word_distance": jensen_shannon_distance(
            F.col("word_shares"), F.col("usual_words")
        ),
    }
    n_words = F.col("n_words")
    too_repetitive = 100 * F.col("n_repeat_words") > rules.max_repeat_percent * n_words
    base_failed = (n_words < rules.min_words) | too_repetitive
    # Expected divergence of a sample of this size drawn from the reference distribution itself.
    sampling_noise = F.try_divide(
        F.lit(rules.common_words / (8 * math.log(2))), n_words
    )
    excess_divergence = F.greatest(
        F.col("word_distance") ** 2 - sampling_noise, F.lit(0)
    )
    scaled_word_divergence = excess_divergence / rules.max_word_distance**2
    is_outlier = (
        F.col("char_distance") / rules.max_char_distance
    ) ** 2 + scaled_word_divergence > 1
    return with_computed(texts, **metrics).select(
        *["row", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"],
        base_failed.alias("base_failed"),
        (~base_failed & ~F.coalesce(is_outlier, F.lit(False))).alias("kept"),
        *["char_distance", "word_distance"],
    )


def _with_reference(texts: DataFrame, references: DataFrame) -> DataFrame:
    global_reference = references.filter(F.col("lang").isNull()).first()
    fallback = F.lit(global_reference.char_shares if global_reference else None).cast(
        "array<double>"
    )
    lang_references = references.filter(F.col("common_words").isNotNull()).select(
        "lang",
        F.array_join("common_words", ",").alias("common_list"),
        F.col("char_shares").alias("usual_chars"),
        F.col("word_shares").alias("usual_words"),
    )
    joined_df = join_dimension(texts, lang_references, ["lang"])
    return joined_df.withColumn("usual_chars", F.coalesce("usual_chars", fallback))


def _get_top_words(texts: DataFrame, limit: int) -> DataFrame:
    """Return each language's ``top`` words and counts, excluding words that occur only once."""
    rank = F.row_number().over(
        Window.partitionBy("lang").orderBy(F.desc("count"), "word")
    )
    return (
        texts.filter(F.col("lang").isNotNull())
        .select("lang", F.explode(split_words(F.col("text"))).alias("word"))
        .filter(~F.col("word").contains(","))
        .groupBy("lang", "word")
        .count()
        .filter(F.col("count") > 1)
        .withColumn("rank", rank)
        .filter(F.col("rank") <= limit)
        .groupBy("lang")
        .agg(
            F.sort_array(F.collect_list(F.struct("rank", "word", "count"))).alias("top")
        )
    )


def _with_char_shares(texts: DataFrame) -> DataFrame:
    """Add ``words`` and the shares of whitespace, plain letters, each marked class and the rest."""
    marked_chars = F.regexp_replace(
        F.regexp_replace("text", _PLAIN_ASCII, ""), _PLAIN, ""
    )
    texts = with_computed(texts, words=split_words(F.col("text")), marked=marked_chars)
    word_chars = F.length(F.concat_ws("", "words")).cast("long")
    texts = with_computed(texts, n_chars=F.length("text"), word_chars=word_chars)
    counts = F.array(
        F.col("n_chars") - F.col("word_chars"),
        F.col("word_chars") - F.length("marked"),
        *(F.regexp_count("marked", F.lit(pattern)) for pattern in _MARKED_CLASSES),
    )
    texts = with_computed(texts, char_counts=counts)
    shares = _proportions_with_remainder(F.col("char_counts"), F.col("n_chars"))
    return with_computed(texts, char_shares=shares)


def _with_reported_counts(texts: DataFrame) -> DataFrame:
    """Add reporting-only counts as plain columns, which Spark prunes unless they are selected."""
    lines = F.filter(F.split("text", "\n"), lambda line: line.rlike(WORD))
    counts = {
        "n_symbols": F.regexp_count("marked", F.lit(SYMBOLS)).cast("long"),
        "n_dup_lines": (F.size("lines") - F.size(F.array_distinct("lines"))).cast(
            "long"
        ),
    }
    return texts.withColumn("lines", lines).withColumns(counts)


def _with_word_shares(texts: DataFrame, rules: QualityRules) -> DataFrame:
    ranks = F.transform("words", lambda word: F.find_in_set(word, F.col("common_list")))
    texts = with_computed(
        with_computed(texts, ranks=ranks), hits=F.array_remove("ranks", 0)
    )
    rank_range = range(1, rules.common_words + 1)
    counts = F.array(
        *(F.size("hits") - F.size(F.array_remove("hits", rank)) for rank in rank_range)
    )
    texts = with_computed(
        texts, word_counts=F.slice(counts, 1, F.array_size("usual_words") - 1)
    )
    return texts.withColumn(
        "word_shares",
        _proportions_with_remainder(F.col("word_counts"), F.size("words")),
    )


def _with_repeat_words(texts: DataFrame) -> DataFrame:
    """Count the words covered by repeated trigrams, found by sorting each text's trigrams.

    Sorting hashes is cheap, so only trigrams with a duplicate hash are compared as text.
    """
    words = F.col("words")

    def pack_hash_and_position(word: Column, position: Column) -> Column:
        trigram_hash = F.hash(word, words[position + 1], words[position + 2]).cast(
            "long"
        )
        return F.shiftleft(trigram_hash, _POSITION_BITS) + position

    def to_trigram_struct(packed: Column) -> Column:
        position = packed.bitwiseAND(2**_POSITION_BITS - 1).cast("int")
        text = F.concat_ws(
            " ", words[position], words[position + 1], words[position + 2]
        )
        return F.struct(text.alias("text"), position.alias("at"))

    start_words = F.slice(words, 1, F.greatest(F.size(words) - 2, F.lit(0)))
    texts = with_computed(
        texts, hashed=F.transform(start_words, pack_hash_and_position)
    )
    texts = with_computed(texts, by_hash=F.sort_array("hashed"))
    candidates = _filter_adjacent_duplicates(
        F.col("by_hash"), lambda x: F.shiftright(x, _POSITION_BITS)
    )
    texts = with_computed(
        texts, by_text=F.sort_array(F.transform(candidates, to_trigram_struct))
    )
    duplicates = _filter_adjacent_duplicates(
        F.col("by_text"), lambda trigram: trigram["text"]
    )
    covered_positions = F.flatten(
        F.transform(duplicates, lambda x: F.sequence(x["at"], x["at"] + 2))
    )
    return with_computed(
        texts, n_repeat_words=F.size(F.array_distinct(covered_positions)).cast("long")
    )


def _filter_adjacent_duplicates(
    items: Column, key_fn: Callable[[Column], Column]
) -> Column:
    """Keep the items of a sorted array whose key matches that of an adjacent item."""
    return F.filter(
        items,
        lambda item, i: (key_fn(item) == key_fn(F.get(items, i - 1)))
        | (key_fn(item) == key_fn(F.get(items, i + 1))),
    )


def _array_sum(values: Column) -> Column:
    return F.aggregate(values, F.lit(0.0), lambda total, value: total + value)


def _normalise(values: Column) -> Column:
    return F.transform(values, lambda value: F.try_divide(value, _array_sum(values)))


def _proportions_with_remainder(counts: Column, total: Column) -> Column:
    counts_with_remainder = F.array_append(
        counts.cast("array<double>"), total - _array_sum(counts)
    )
    return F.transform(counts_with_remainder, lambda count: F.try_divide(count, total))

"""Deduplicate lines across documents, such as menus, notices and licence headers.

Bloom filters first identify lines that may appear in multiple documents. Only these candidates are
shuffled, with their full keys, to confirm each duplicate and determine which document keeps it.
"""

from collections import defaultdict
from functools import partial
from itertools import compress

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from xxhash import xxh3_64_intdigest

from civitally.llm.bloom import (
    MAX_FILTER_BYTES,
    DuplicateFilter,
    build_duplicate_filter,
)
from civitally.llm.corpus import KEY_FIELD, WHITE_SPACE, document_key, coalesce_to_empty
from civitally.llm.joins import prefiltered_left_join, join_to_groups
from civitally.llm.tasks import Rows, batch_by_weight, map_rows
from civitally.operators.rows import with_computed
from civitally.operators.sizing import estimate_size_bytes
from civitally.sources.scratch import materialize, release

MIN_LINE_LENGTH = 10
_STORED_BYTES_PER_LINE = 64
_MAX_CODE_POINT_BYTES = 4


def drop_repeated_lines(
    docs: DataFrame,
    min_length: int = MIN_LINE_LENGTH,
    filter_bytes: int = MAX_FILTER_BYTES,
) -> DataFrame:
    """Deduplicate lines across documents, keeping each in the document with the smallest id.

    Lines are compared after trimming whitespace and lowercasing A-Z; those shorter than
    ``min_length`` code points are always kept. Returns one row per input row: ``doc_id``, the
    remaining ``text``, ``n_lines`` before deduplication and ``n_dropped``. ``filter_bytes`` limits
    the size of each Bloom filter and does not affect the result.

    Null or empty text counts as one empty line. Rows that share an id, including null, count as one
    document and are not deduplicated against each other; null ids sort last. Texts and lines may
    have any length. Other columns are ignored, and empty input produces an empty result.
    """
    raw = docs.select(document_key(), coalesce_to_empty().cast("binary"))
    with build_duplicate_filter(
        raw,
        lambda rows: (
            xxh3_64_intdigest(x)
            for _, text in rows
            for x in _index_lines(text, min_length)
        ),
        estimate_size_bytes(docs) // _STORED_BYTES_PER_LINE,
        filter_bytes,
    ) as repeats:
        find_candidates = partial(
            _find_candidate_lines, repeats=repeats, min_length=min_length
        )
        candidates = materialize(
            map_rows(
                raw, find_candidates, f"{KEY_FIELD}, line binary, numbers array<int>"
            )
        )
    lines_to_drop = _find_lines_to_drop(candidates)
    release(candidates)

    rows = prefiltered_left_join(
        docs.select(document_key(), coalesce_to_empty().alias("text")), lines_to_drop
    )
    rows = with_computed(rows, lines=F.split("text", "\n"))
    retained_indices = F.array_except(
        F.sequence(F.lit(0), F.size("lines") - 1), "dropped"
    )
    cleaned_text = F.array_join(
        F.transform(retained_indices, lambda index: F.col("lines")[index]), "\n"
    )
    is_unchanged = F.col("dropped").isNull()
    return rows.select(
        F.col("key.id").alias("doc_id"),
        F.when(is_unchanged, F.col("text")).otherwise(cleaned_text).alias("text"),
        F.size("lines").cast("long").alias("n_lines"),
        F.when(is_unchanged, 0)
        .otherwise(F.size("dropped"))
        .cast("long")
        .alias("n_dropped"),
    )


def _index_lines(text: bytes, min_length: int) -> dict[bytes, list[int]]:
    """Map each normalised line of at least ``min_length`` code points to its line numbers."""
    line_numbers = defaultdict(list)
    fast_path_bytes = min_length * _MAX_CODE_POINT_BYTES
    for line_number, line in enumerate(text.lower().split(b"\n")):
        line = line.strip(WHITE_SPACE)
        if (
            len(line) >= fast_path_bytes
            or len(line.decode(errors="replace")) >= min_length
        ):
            line_numbers[line].append(line_number)
    return line_numbers


def _find_candidate_lines(
    rows: Rows, repeats: DuplicateFilter, min_length: int
) -> Rows:
    lines = (
        (key, *line)
        for key, text in rows
        for line in _index_lines(text, min_length).items()
    )
    for batch in batch_by_weight(lines, lambda line: len(line[1]) + 64, 2**20):
        hashes = (xxh3_64_intdigest(line) for _, line, _ in batch)
        yield from compress(batch, repeats.suspects(hashes))


def _find_lines_to_drop(candidates: DataFrame) -> DataFrame:
    """Return the line numbers to drop from each affected document."""
    line_stats = candidates.groupBy("line").agg(
        F.min("key.id").alias("owner"), F.count("*").alias("holders")
    )
    duplicate_lines = materialize(line_stats.filter(F.col("holders") > 1))
    lines_to_drop = materialize(
        join_to_groups(candidates, duplicate_lines, "line", "holders", spread_by="key")
        .filter(~F.col("key.id").eqNullSafe(F.col("owner")))
        .groupBy("key")
        .agg(F.flatten(F.collect_set("numbers")).alias("dropped"))
    )
    release(duplicate_lines)
    return lines_to_drop

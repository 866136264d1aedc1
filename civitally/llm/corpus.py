"""Corpus table loading and the definitions shared by all operators."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from civitally.sources.tables import table_path

# Space, tab, line feed, vertical tab, form feed and carriage return. A word is a run of any other
# characters, matching the definition of \S in Spark's regular expressions.
WHITE_SPACE = b" \t\n\x0b\x0c\r"
WORD = r"\S+"


def read_corpus(
    spark: SparkSession, data_dir: str, table_name: str = "documents"
) -> DataFrame:
    """Read the ``documents``, ``pages`` or ``labels`` table with all its columns."""
    return spark.read.parquet(table_path(data_dir, table_name))


def coalesce_to_empty(column: str = "text") -> Column:
    """Cast the column to string, replacing null with an empty string."""
    return F.coalesce(F.col(column).cast("string"), F.lit(""))


def split_words(text: Column) -> Column:
    """Split text on whitespace into an array of words, preserving their order."""
    # Splitting on a single literal character is twice as fast as matching each word by regex.
    return F.array_remove(
        F.split(F.regexp_replace(text, r"[\t\n\x0B\f\r]", " "), " "), ""
    )


def select_id_and_text(docs: DataFrame) -> DataFrame:
    """Select only ``doc_id`` (as a long) and non-null ``text`` to avoid column name collisions."""
    return docs.select(
        F.col("doc_id").cast("long").alias("doc_id"), coalesce_to_empty().alias("text")
    )


def row_key(id_column: str, *content: Column) -> Column:
    """Build a ``key`` for joining results back to their rows, even with null or duplicate ids.

    Struct equality is null-safe on the fields. Only duplicate rows share a key.
    """
    row_id = F.col(id_column).cast("long").alias("id")
    return F.struct(row_id, F.xxhash64(*content).alias("content")).alias("key")


def document_key() -> Column:
    """Return the ``row_key`` of a document."""
    return row_key("doc_id", coalesce_to_empty())


KEY_FIELD = "key struct<id: bigint, content: bigint>"

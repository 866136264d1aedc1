"""Index and one-hot encoding for categorical columns of any cardinality.

``StringIndexer`` and ``OneHotEncoder`` keep all categories in one process's memory. This module
stores the encoding in a lookup table, built with a distributed sort and applied with a join.
"""

from pyspark.ml.linalg import VectorUDT
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from civitally.operators.joins import join_dimension
from civitally.operators.ordering import with_row_number

# JSON template for an MLlib sparse vector, the only way to build one from columns within the JVM.
_ONE_HOT_JSON = '{"vector": {"type": 0, "size": %s, "indices": [%s], "values": [1.0]}}'


def fit_category_encoding(df: DataFrame, column: str) -> DataFrame:
    """Build a lookup table of ``category_index``, ``vector_size`` and ``one_hot`` per category.

    Categories are indexed from 0 by descending frequency, then by value. Null always comes last.
    """
    frequencies = df.filter(F.isnotnull(column)).groupBy(column).count()
    null_category = df.sparkSession.range(1).select(F.lit(0).alias("count"))
    categories = frequencies.unionByName(null_category, allowMissingColumns=True)
    ranked = with_row_number(categories, [F.desc("count"), column], "position")
    index = (F.col("position") - 1).cast("int")
    size = F.lit(ranked.count())
    return ranked.select(
        column,
        index.alias("category_index"),
        size.alias("vector_size"),
        _one_hot(index, size).alias("one_hot"),
    )


def encode(df: DataFrame, lookup: DataFrame, column: str) -> DataFrame:
    """Join the encoding columns from ``lookup``. Unseen values map to the null category."""
    size = F.lit(lookup.count())
    defaults = {
        "category_index": size - 1,
        "vector_size": size,
        "one_hot": _one_hot(size - 1, size),
    }
    # Wrap the key in a struct to make the join null-safe.
    join_key = F.struct(column).alias("_value")
    encoded = join_dimension(
        df.select("*", join_key), lookup.select(join_key, *defaults), ["_value"]
    )
    return encoded.select(
        *df.columns,
        *[F.coalesce(name, default).alias(name) for name, default in defaults.items()]
    )


def _one_hot(index: Column, size: Column) -> Column:
    vector_json = F.format_string(_ONE_HOT_JSON, size, index)
    return F.from_json(vector_json, StructType().add("vector", VectorUDT()))["vector"]

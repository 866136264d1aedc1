"""From raw documents to a tokenized training mix.

    spark-submit --conf spark.checkpoint.dir=SHARED corpus_pipeline.py DATA_DIR OUTPUT_DIR

Each stage reads the full output of the previous stage. All but the last preserve the input
columns. Null ids, null sources and extra columns pass through every stage, and empty input
produces empty output.
"""

import argparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from civitally.llm.bpe import ByteBpe, resolve_tokenizer_file
from civitally.llm.corpus import read_corpus
from civitally.llm.exact_dedup import drop_exact_duplicates
from civitally.llm.jaccard import drop_near_duplicates
from civitally.llm.jobs import RANK_FILE, SOURCE_WEIGHTS
from civitally.llm.mixing import assign_cyclic_weights, plan_mix
from civitally.llm.quality import drop_low_quality
from civitally.session import create_session
from civitally.sources.scratch import resolve_output_folder, scratch_scope


def filter_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents whose text is null, short, repetitive or unlike prose in its language."""
    return drop_low_quality(docs)


def remove_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate texts ignoring whitespace, keeping the longest, then the smallest id."""
    return drop_exact_duplicates(docs)


def remove_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the smallest id per near-duplicate cluster (80% similarity on five-word shingles).

    Texts without words never match and are always kept.
    """
    return drop_near_duplicates(docs)


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Resample documents by source weight, up to three copies each, dropping empty documents."""
    return plan_mix(docs, assign_cyclic_weights(docs, SOURCE_WEIGHTS)).apply(docs)


def tokenize(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return each row's ``token_ids`` (none for null text) and digests of ids and decoded bytes."""
    tokenizer = ByteBpe(resolve_tokenizer_file(RANK_FILE))
    decoded = tokenizer.round_trip(docs, keep_ids=True)
    return decoded.withColumn("decoded_sha256", F.sha2("decoded", 256)).drop("decoded")


STAGES = [
    ("quality_rules", filter_quality),
    ("exact_dedup", remove_copies),
    ("near_dedup", remove_near_copies),
    ("source_mix", mix_sources),
    ("bpe_tokens", tokenize),
]


def run(spark: SparkSession, sf_dir: str, output_dir: str | None = None) -> DataFrame:
    """Run the stages on ``documents`` in ``sf_dir``. Each writes a subdirectory named after it."""
    output_root = resolve_output_folder(spark, output_dir)
    docs = read_corpus(spark, sf_dir)
    for name, stage in STAGES:
        with scratch_scope(spark):
            stage(spark, docs, sf_dir).write.parquet(f"{output_root}/{name}")
        docs = spark.read.parquet(f"{output_root}/{name}")
    return docs


def main() -> None:
    """Run the pipeline from the command line and print the output document and token counts."""
    parser = argparse.ArgumentParser(description=__doc__.splitlines()[0])
    parser.add_argument("data_dir", help="the folder that holds documents.parquet")
    parser.add_argument(
        "output_dir", help="the folder that gets the result of each stage"
    )
    args = parser.parse_args()
    tokenized = run(create_session("corpus pipeline"), args.data_dir, args.output_dir)
    tokenized.agg(
        F.count("*").alias("documents"), F.sum("n_tokens").alias("tokens")
    ).show()


if __name__ == "__main__":
    main()

"""Jobs that run the corpus operators on a data folder's ``documents``, ``pages`` and ``labels``."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from civitally.llm import mixing, token_files, warc
from civitally.llm.bpe import ByteBpe, resolve_tokenizer_file
from civitally.llm.corpus import read_corpus
from civitally.llm.exact_dedup import duplicate_groups
from civitally.llm.html_text import extract_main_text
from civitally.llm.jaccard import SimilaritySettings, group_near_duplicates
from civitally.llm.line_dedup import MIN_LINE_LENGTH, drop_repeated_lines
from civitally.llm.quality import assess_quality
from civitally.llm.toxicity import ToxicitySettings, fit_toxicity
from civitally.operators.sizing import spread
from civitally.sources.scratch import resolve_output_folder

RANK_FILE = "byte_bpe_multi_50k.tiktoken"
TOKENIZER_FILE = "byte_bpe_50k.json"
SOURCE_WEIGHTS = (5, 2, 1)
HELD_OUT_FOLDS = 5


def bpe_round_trip(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Encode and decode each document, returning digests of its token ids and decoded bytes."""
    bpe = ByteBpe(resolve_tokenizer_file(RANK_FILE, tokenizer_dir))
    decoded = bpe.round_trip(read_corpus(spark, data_dir))
    return decoded.withColumn("decoded_sha256", F.sha2("decoded", 256)).drop("decoded")


def page_main_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the article text from each web page."""
    return extract_main_text(read_corpus(spark, data_dir, "pages"))


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each document's quality metrics and flag whether it is prose in its language."""
    return assess_quality(spread(read_corpus(spark, data_dir), "doc_id"))


def exact_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map each document to the copy retained by exact deduplication, ignoring whitespace."""
    groups = duplicate_groups(read_corpus(spark, data_dir))
    return groups.withColumnRenamed("digest", "text_sha256").drop("key")


def near_duplicates(
    spark: SparkSession, data_dir: str, shingle_words: int = 4, threshold: float = 0.85
) -> DataFrame:
    """Group near-duplicate documents by the Jaccard similarity of their word shingles."""
    groups = group_near_duplicates(
        read_corpus(spark, data_dir), SimilaritySettings(shingle_words, threshold)
    )
    return groups.drop("leads", "key")


def source_mix(
    spark: SparkSession, data_dir: str, budget_share: float = 1.0
) -> DataFrame:
    """Count the words sampled from each document for a mix with source weights 5, 2, 1, 5, ..."""
    docs = read_corpus(spark, data_dir)
    weights = mixing.assign_cyclic_weights(docs, SOURCE_WEIGHTS)
    return mixing.plan_mix(docs, weights, budget_share).per_document()


def warc_round_trip(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write all pages to the ``warc`` subfolder, then read back and summarize each record."""
    folder = f"{resolve_output_folder(spark, output_dir)}/warc"
    warc.write_warc(read_corpus(spark, data_dir, "pages"), folder)
    return warc.summarize_page_records(warc.read_warc(spark, folder))


def repeated_lines(
    spark: SparkSession, data_dir: str, min_length: int = MIN_LINE_LENGTH
) -> DataFrame:
    """Drop lines that appear in an earlier document and return a digest of the remaining text."""
    cleaned = drop_repeated_lines(read_corpus(spark, data_dir), min_length)
    return cleaned.withColumn("kept_sha256", F.sha2("text", 256)).drop("text")


def toxicity_scores(
    spark: SparkSession,
    data_dir: str,
    max_training_rows: int = ToxicitySettings.max_training_rows,
) -> DataFrame:
    """Score each document for toxicity, holding out a fifth of the labels from training."""
    held_out = F.crc32(F.col("doc_id").cast("string")) % HELD_OUT_FOLDS == 0
    docs = read_corpus(spark, data_dir)
    labels = read_corpus(spark, data_dir, "labels")
    model = fit_toxicity(
        docs, labels.filter(~held_out), ToxicitySettings(max_training_rows)
    )
    return model.score(docs).select(
        "doc_id", held_out.alias("held_out"), "score", "predicted"
    )


def token_file_round_trip(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    tokenizer_dir: str | None = None,
    end_id: int = 2,
) -> DataFrame:
    """Write token ids to the ``tokens`` subfolder, then read back and summarize each document."""
    folder = f"{resolve_output_folder(spark, output_dir)}/tokens"
    tokenizer = resolve_tokenizer_file(TOKENIZER_FILE, tokenizer_dir)
    token_files.write_tokens(read_corpus(spark, data_dir), folder, tokenizer, end_id)
    return token_files.read_tokens(spark, folder, keep_ids=False)

"""Synthetic texts and helpers for the corpus tests."""

import random
import re
from pathlib import Path

import duckdb
from pyspark.sql import functions as F

from civitally.sources.tables import from_rows

DOCUMENTS_SCHEMA = "doc_id bigint, text string, lang string, source string"
# Column names that the operators use internally.
CONFLICTING_COLUMNS = """key row size words lines copies digest content line node kept score token_ids count
    capture payload queue weight n_words _word _shard""".split()

_SYLLABLES = "ka lo mi ne su ta ri vo de an or el".split()
_STOPWORDS = {
    "en": "the of and to in is".split(),
    "de": "der die und das mit von".split(),
}


def generate_text(n_words, seed, lang="en"):
    """Generate sentences of random pseudo-words mixed with the language's stopwords."""
    rng, words = random.Random(seed), []
    for i in range(n_words):
        pseudo_word = "".join(rng.choices(_SYLLABLES, k=rng.randint(2, 4)))
        word = rng.choice(_STOPWORDS[lang]) if rng.random() < 0.35 else pseudo_word
        words.append(word.capitalize() if i % 12 == 0 else word + "." * (i % 12 == 11))
    return " ".join(words)


def replace_random_words(text, n_replacements, seed):
    """Return the text with ``n_replacements`` randomly chosen words replaced."""
    rng, words = random.Random(seed), text.split(" ")
    for i in rng.sample(range(len(words)), n_replacements):
        words[i] = f"edit{rng.randrange(10**9)}"
    return " ".join(words)


LONG_TEXT = "\n".join(generate_text(150, seed) for seed in range(1_000, 1_300))
EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n\x0b\x0c ",
    "one",
    "Ünïcödé İ ß 漢字 🙂 \xa0no-break\N{LINE SEPARATOR}line\x85next\x1cfile \x00 nul",
    "it's   spaced \n\n\n out,  isn't it?  <|endoftext|> 12345  ",
    LONG_TEXT,
]


def split_words(text):
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def ascii_lower(text):
    return text.encode().lower().decode()


def with_conflicting_columns(df):
    return df.withColumns({name: F.lit("clash") for name in CONFLICTING_COLUMNS})


def documents(spark, records):
    """Build a DataFrame from ``(doc_id, text[, lang[, source]])`` rows, plus conflicting columns."""
    padded_records = [(*row, *("en", "web")[len(row) - 2 :]) for row in records]
    return with_conflicting_columns(from_rows(spark, padded_records, DOCUMENTS_SCHEMA))


def pages(spark, records):
    return with_conflicting_columns(
        from_rows(spark, records, "page_id bigint, url string, html string")
    )


def query_duckdb(data_dir, sql):
    """Run a DuckDB query against the documents, pages and labels tables in ``data_dir``."""
    with duckdb.connect() as connection:
        for name in ("documents", "pages", "labels"):
            connection.execute(
                f"CREATE VIEW {name} AS FROM '{Path(data_dir, name)}.parquet'"
            )
        return connection.sql(sql).fetchall()

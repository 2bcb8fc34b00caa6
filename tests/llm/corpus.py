"""Synthetic documents and helpers for testing the corpus operators."""

import random
import re

from cohortlens.runtime.arrow import create_local_dataframe

DOCUMENTS_SCHEMA = "doc_id long, text string"

# Null, empty, blank, a single word, every kind of whitespace, and non-ASCII characters.
EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\n",
    "one",
    "a\vb\fc\rd\te\n f ",
    "no\xa0break É 😀 中文 \x00 ▁x",
]


def generate_text(seed: int, num_words: int) -> str:
    """Generate a text of ``num_words`` random words, nearly all distinct."""
    rng = random.Random(seed)
    return " ".join(
        "".join(rng.choices("aeinorstlm", k=rng.randint(3, 8)))
        for _ in range(num_words)
    )


def split(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def table(spark, rows, schema=DOCUMENTS_SCHEMA, partitions=3):
    return create_local_dataframe(spark, rows, schema).coalesce(partitions)


def get_physical_plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()

"""Small synthetic corpora for the tests."""

import random
from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from tallyflow.llm.tables import SCHEMAS
from tallyflow.operators.frames import create_literal_df

# Names the operators use for their own output or intermediate columns.
CLASHING_NAMES = """
    row count key spans start end line lines host number place rank path epoch n_tokens kept
    n_words depleted removed_lines removed_runs n_removed_lines n_shingles seed owner gram _salt
    _slice""".split()

EDGE_CASE_TEXTS = {
    -7: "negative id",
    1001: None,
    1002: "",
    1003: " \t\r\n\x0b\x0c ",
    1004: "one",
    1005: "ONE",
    1006: "Émile émile\u00a0no-break \u2003wide \x00nul \x1fcontrol 😀 İ K",
    2**62: "a huge id",
}


def generate_text(rng: random.Random, n_words: int, vocabulary: int = 100_000) -> str:
    """Generate random words of varying length, some with non-ASCII characters."""
    word_ids = (rng.randrange(vocabulary) for _ in range(n_words))
    return " ".join(f"w{word_id}" + "é" * (word_id % 7) for word_id in word_ids)


def replace_random_words(rng: random.Random, text: str, n_edits: int) -> str:
    """Replace `n_edits` randomly chosen words in the text with new ones."""
    words = text.split(" ")
    for position in rng.sample(range(len(words)), n_edits):
        words[position] = f"new{rng.randrange(10**9)}"
    return " ".join(words)


def numbered(rng: random.Random, texts: list[str]) -> dict[int, str | None]:
    """Assign ids to the texts in random order and add the `EDGE_CASE_TEXTS`."""
    return dict(enumerate(rng.sample(texts, len(texts)))) | EDGE_CASE_TEXTS


def documents(
    spark: SparkSession,
    texts: Mapping[int, str | None],
    sources: Mapping[int, str] | None = None,
) -> DataFrame:
    """Build a deliberately dirty DataFrame that operators must treat as exactly these documents.

    `lang` and `n_chars` are null, as is `source` unless provided. The first document gets three
    extra rows: an exact duplicate, one with a null id and one with a null text. Extra columns
    collide with the operators' own column names.
    """
    rows = [(n, text, None, (sources or {}).get(n), None) for n, text in texts.items()]
    for doc_id, text, *rest in rows[:1]:
        rows += [(doc_id, text, *rest), (None, text, *rest), (doc_id, None, *rest)]
    return with_clashing_columns(
        create_literal_df(spark, rows, SCHEMAS["documents"]).repartition(3)
    )


def with_clashing_columns(df: DataFrame) -> DataFrame:
    return df.withColumns({name: lit("clash") for name in CLASHING_NAMES})


def spans(span_structs: list[dict]) -> list[tuple[int, int]]:
    return [(span["start"], span["end"]) for span in span_structs]

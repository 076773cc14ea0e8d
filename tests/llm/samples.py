"""Small test inputs for the corpus operators. All text is synthetic, including the toxic and corrupted samples."""

import random

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

EDGE_CASE_TEXTS = [
    None,
    "",
    " ",
    " \t\r\n\x0b\x0c",
    "a",
    "Two words",
    "  It's  THEY'LL we'd,,  isn't\n\nNew\nline. \n x ",
    "naïve e\u0301 İstanbul ΟΔΟΣ ǅ ẞ ﬁ Å ½ ²³ ٣ 12345",
    "no\xa0 break\u2003 em\u3000 wide\u2028 \x85 next\x1c \x1f \u200b x",
    "電池は長持ちします。🙂👍🏽 한국어 \U0001d49c\U0010ffff",
    "a<|endoftext|>b <|endoftext|> <|startoftext|><|ENDOFTEXT|>  <|endoftext|>",
    "nul\x00byte \\u003c </w> ▁ <s> <0x0A> <unk>",
    "ab" * 3_000,
    "the quick brown fox. " * 5_000,
]

# Column names that the operators use internally or return, for testing name collisions.
CONFLICTING_COLUMNS = "row key place rejected score ids length start fingerprint kept groups vector model payload page".split()


def generate_vocabulary(
    rng: random.Random,
    size: int = 600,
    letters: str = "aeiounrstl",
    max_length: int = 7,
) -> list[str]:
    return [
        "".join(rng.choices(letters, k=rng.randint(2, max_length))) for _ in range(size)
    ]


def sentence(rng: random.Random, vocabulary: list[str]) -> str:
    return " ".join(rng.choices(vocabulary, k=rng.randint(6, 14))).capitalize() + "."


def generate_text(
    rng: random.Random, vocabulary: list[str], n_sentences: int = 10
) -> str:
    return "".join(
        sentence(rng, vocabulary) + rng.choice("   \n") for _ in range(n_sentences)
    )


def make_edge_case_rows() -> list[tuple[int | None, str | None]]:
    """Return edge-case texts and generated prose, with a null ID, a duplicate ID, a duplicate row and min/max IDs."""
    rng = random.Random(1)
    vocabulary = generate_vocabulary(rng)
    rows = list(
        enumerate(
            [*EDGE_CASE_TEXTS, *(generate_text(rng, vocabulary) for _ in range(20))]
        )
    )
    return [
        *rows,
        (None, "no id at all"),
        (5, "a second text"),
        rows[6],
        (-(2**63), "lowest"),
        (2**63 - 1, "highest"),
    ]


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    return df.withColumns(
        {name: lit("extra") for name in CONFLICTING_COLUMNS if name not in df.columns}
    )


def make_documents_df(spark: SparkSession, rows: list[tuple]) -> DataFrame:
    """Build a DataFrame from ``(doc_id, text[, lang[, source]])`` tuples and add ``CONFLICTING_COLUMNS``."""
    padded_rows = [(*row, None, None)[:4] for row in rows]
    df = spark.createDataFrame(
        padded_rows, "doc_id bigint, text string, lang string, source string"
    )
    return with_conflicting_columns(df.coalesce(3))

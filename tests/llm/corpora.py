"""Small test corpora. All texts, addresses, card numbers and credentials here are synthetic."""

import random
from collections import Counter

from pyspark.sql import DataFrame, SparkSession

from gradecast.sources.frames import create_local_dataframe

SYLLABLES = ["ka", "lo", "mi", "ne", "su", "ra", "ve", "do", "pu", "gé", "fa", "bi"]

# Names that collide with the operators' temporary columns.
CONFLICTING_COLUMN_NAMES = [
    "text_hash",
    "_finding",
    "_key",
    "_risky",
    "_row_id",
    "_row_hash",
    "_score",
    "words",
    "a.b",
]


def make_words(n_words: int, seed: int) -> list[str]:
    rng = random.Random(seed)
    return [
        "".join(rng.choices(SYLLABLES, k=rng.randint(2, 4))) for _ in range(n_words)
    ]


def make_prose(n_words: int, seed: int, per_line: int = 12) -> str:
    words = make_words(n_words, seed)
    return "\n".join(
        " ".join(words[i : i + per_line]).capitalize() + "."
        for i in range(0, n_words, per_line)
    )


def make_edge_case_documents() -> list[tuple[int | None, str | None]]:
    """Build rows with nulls, empty and very long texts, extreme and duplicate IDs, and skew (a third are identical)."""
    rows = [(doc_id, make_prose(20 + 17 * doc_id, doc_id)) for doc_id in range(1, 25)]
    rows += [
        (30, None),
        (31, ""),
        (32, " \n\t\r\n"),
        (33, "one"),
        (34, "Two words"),
        (35, "😀 \0 İ ΟΔΟΣ e\u0301"),
    ]
    rows += [
        (36, make_prose(40_000, 36)),
        (37, "x" * 30_000),
        (38, rows[3][1]),
        (2**63 - 1, make_prose(60, 39)),
    ]
    rows += [
        (-(2**63), make_prose(60, 40)),
        (None, make_prose(60, 41)),
        (None, None),
        (5, make_prose(70, 42)),
        (0, rows[4][1]),
    ]
    return random.Random(0).sample(rows + [rows[6]] * 19, len(rows) + 19)


def frame(
    spark: SparkSession, rows: list[tuple], id_column: str = "doc_id"
) -> DataFrame:
    return create_local_dataframe(
        spark, rows, f"{id_column} bigint, text string"
    ).coalesce(3)


def with_conflicting_columns(docs_df: DataFrame) -> DataFrame:
    return docs_df.selectExpr(
        "*", *(f"'mine' AS `{name}`" for name in CONFLICTING_COLUMN_NAMES)
    )


def to_multiset(df: DataFrame) -> Counter:
    """Collect the rows of ``df`` as a multiset of tuples."""
    return Counter(map(tuple, df.collect()))

"""Small test corpora. All text is synthetic."""

import os
from random import Random
from string import ascii_lowercase

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from tests.support import frame

DOCUMENT_SCHEMA = "doc_id bigint, text string"

# Names that collide with the operators' own columns.
CONFLICTING_COLUMNS = "id row key document digest words matches mentions leaks node start tokens n".split()


def random_text(seed: int, num_words: int) -> str:
    """Generate random words, so that texts from different seeds have almost no overlap."""
    rng = Random(seed)
    letters = ascii_lowercase + "éñü"
    return " ".join(
        "".join(rng.choices(letters, k=rng.randint(2, 8))) for _ in range(num_words)
    )


def make_edge_case_rows() -> list[tuple]:
    """Return null, empty, wordless, short and very long texts, plus null IDs and duplicates."""
    duplicate_row = (903, random_text(903, 60))
    return [
        (900, None),
        (901, ""),
        (902, " ?! \n"),
        duplicate_row,
        duplicate_row,
        (903, random_text(904, 50)),
        (None, random_text(905, 70)),
        (None, None),
        (-7, "One\x00two 😀 İΣ 漢字"),
        (906, random_text(906, 50_000)),
        (907, "na " * 3_000),
    ]


def documents(spark: SparkSession, rows: list[tuple]) -> DataFrame:
    """Build a DataFrame of `doc_id`, `text` and `CONFLICTING_COLUMNS` in at most two partitions."""
    extra_columns = {name: lit("mine") for name in CONFLICTING_COLUMNS}
    return frame(spark, rows, DOCUMENT_SCHEMA).coalesce(2).withColumns(extra_columns)


def with_extra_columns(rows: list[tuple]) -> list[tuple]:
    """Append to each row the extra column values that `documents` adds."""
    return [(*row, *["mine"] * len(CONFLICTING_COLUMNS)) for row in rows]


def tokenizer_path(name: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)

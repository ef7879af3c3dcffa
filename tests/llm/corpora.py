"""Small synthetic text corpora for tests."""

import random
from collections.abc import Iterable

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

# Column names that the operators use internally.
CLASHING_COLUMNS = (
    "row_key doc data node root bands line number place removed kept score features margin carried "
    "found spans start end count toxic fold verdict candidates token_ids similarity prediction"
).split()

_SYLLABLES = "ba de fi go hu ja ke li mo nu pa re si to vu wé zö".split()


def random_text(seed: int, num_words: int) -> str:
    """Generate random words, deterministically for a given seed."""
    rng = random.Random(seed)
    syllables = (rng.choices(_SYLLABLES, k=rng.randint(2, 4)) for _ in range(num_words))
    return " ".join(map("".join, syllables))


def replace_words(text: str, *positions: int) -> str:
    """Replace the words at the given positions with placeholders."""
    words = text.split(" ")
    for position in positions:
        words[position] = f"other{hash(positions) % 10**6}x{position}"
    return " ".join(words)


EDGE_CASE_ROWS = [
    (900, None),
    (901, ""),
    (902, " \n\t\r\n"),
    (903, "?!"),
    (904, "one"),
    (905, "nul\x00byte 🙂 café 日本語   İstanbul"),
    (906, random_text(906, 30_000)),
    (907, "z" * 60_000),
    (908, random_text(908, 90)),
    (908, random_text(908, 90)),
    (908, random_text(909, 90)),
    (None, random_text(910, 90)),
    (None, None),
    (-(2**63), random_text(911, 3)),
]


def make_documents_df(
    spark: SparkSession, rows: Iterable[tuple], id_column: str = "doc_id"
) -> DataFrame:
    """Build a three-partition DataFrame of IDs and texts, plus columns to test name collisions."""
    rows = list(rows)
    ids, texts = ([row[index] for row in rows] for index in (0, 1))
    table = pa.table(
        {id_column: pa.array(ids, pa.int64()), "text": pa.array(texts, pa.string())}
    )
    df = spark.createDataFrame(table).repartition(3, id_column)
    return df.withColumns({name: F.lit(f"own {name}") for name in CLASHING_COLUMNS})


def in_order(rows: Iterable) -> list[tuple]:
    """Return rows as tuples in a null-safe sort order."""
    return sorted(map(tuple, rows), key=repr)


def assert_columns_pass_through(result_df: DataFrame, input_df: DataFrame) -> None:
    """Assert that a filtered DataFrame preserves the input schema and extra column values."""
    assert result_df.dtypes == input_df.dtypes
    expected = tuple(f"own {name}" for name in CLASHING_COLUMNS)
    assert set(result_df.select(*CLASHING_COLUMNS).collect()) <= {expected}

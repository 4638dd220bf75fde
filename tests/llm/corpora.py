"""Small test corpora. All text is synthetic, and most of it is randomly generated."""

import random
from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from starmart.operators.frames import literal_frame

# Names that collide with the operators' intermediate columns, plus one that needs quoting.
CONFLICTING_COLUMN_NAMES = [
    "row",
    "id",
    "version",
    "fingerprint",
    "size",
    "label",
    "count",
    "site",
    "_work",
    "with.dot",
]


def random_words(
    seed: object, num_words: int, alphabet: str = "abcdefghiklmnoprstu"
) -> list[str]:
    rng = random.Random(str(seed))
    return [
        "".join(rng.choices(alphabet, k=rng.randint(2, 9))) for _ in range(num_words)
    ]


def random_text(
    seed: object, num_words: int, alphabet: str = "abcdefghiklmnoprstu"
) -> str:
    return " ".join(random_words(seed, num_words, alphabet))


def apply_random_edits(words: list[str], num_edits: int, seed: object) -> list[str]:
    """Return a copy of ``words`` with ``num_edits`` random insertions, deletions or substitutions."""
    rng = random.Random(str(seed))
    edited = list(words)
    for word in random_words(("edit", seed), num_edits):
        position = rng.randrange(len(edited))
        num_deleted, inserted = rng.choice([(0, [word]), (1, []), (1, [word])])
        edited[position : position + num_deleted] = inserted
    return edited


def make_documents_df(
    spark: SparkSession, rows: Iterable[tuple], partitions: int = 3
) -> DataFrame:
    return literal_frame(spark, rows, "doc_id bigint, text string").repartition(
        partitions
    )


def with_conflicting_columns(df: DataFrame, *extra_columns: str) -> DataFrame:
    return df.withColumns(
        {name: lit("mine") for name in [*CONFLICTING_COLUMN_NAMES, *extra_columns]}
    )


def assert_preserves_conflicting_columns(result_df: DataFrame) -> None:
    rows = result_df.collect()
    assert rows and all(
        row[name] == "mine" for row in rows for name in CONFLICTING_COLUMN_NAMES
    )
    assert len(set(result_df.columns)) == len(result_df.columns)


def assert_runs_without_python(result_df: DataFrame) -> None:
    plan = result_df._jdf.queryExecution().executedPlan().toString()
    assert not [
        node
        for node in ("Python", "Pandas", "Arrow", "ExistingRDD", "Cartesian")
        if node in plan
    ]

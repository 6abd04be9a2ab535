"""Helpers for building and inspecting small test corpora. All generated text is synthetic."""

import random
from collections.abc import Iterable, Sequence

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

# Names that the operators use for output or intermediate columns.
COLLIDING_COLUMN_NAMES = (
    *(
        "row",
        "slice",
        "size",
        "key",
        "kept",
        "score",
        "spans",
        "length",
        "line",
        "words",
    ),
    *("checksum", "component_id", "taken", "offset", "n_bytes", "hex", "origin", "a.b"),
)


def make_documents(
    spark: SparkSession,
    texts: Sequence[str | None],
    ids: Iterable[int | None] | None = None,
    sources: Sequence[str | None] | None = None,
) -> DataFrame:
    """Build a documents DataFrame of up to three partitions, with extra colliding columns."""
    table = pa.table(
        {
            "doc_id": pa.array(range(len(texts)) if ids is None else ids, pa.int64()),
            "text": pa.array(texts, pa.string()),
            "source": pa.array(sources or [None] * len(texts), pa.string()),
        }
    )
    extra_columns = (lit("extra").alias(name) for name in COLLIDING_COLUMN_NAMES)
    return spark.createDataFrame(table).coalesce(3).select("*", *extra_columns)


def words(rng: random.Random, count: int, vocabulary: int = 10**6) -> list[str]:
    """Sample `count` words with replacement from a vocabulary of the given size."""
    return [f"w{rng.randrange(vocabulary)}" for _ in range(count)]


def replace_random_words(
    rng: random.Random, original: Sequence[str], count: int
) -> list[str]:
    """Return a copy of `original` with `count` randomly chosen words replaced by new ones."""
    variant = list(original)
    for index in rng.sample(range(len(variant)), count):
        variant[index] = f"x{rng.randrange(10**9)}"
    return variant


def read_texts(data_dir: str) -> dict[int, str]:
    """Read the document texts in `data_dir` into a dict keyed and ordered by `doc_id`."""
    table = pq.read_table(f"{data_dir}/documents.parquet").sort_by("doc_id").to_pydict()
    return {doc_id: text or "" for doc_id, text in zip(table["doc_id"], table["text"])}


def collect_by_id(df: DataFrame) -> dict:
    """Collect the rows into a dict keyed by `doc_id`, asserting that the IDs are unique."""
    rows = df.collect()
    assert len({row.doc_id for row in rows}) == len(rows)
    return {row.doc_id: row for row in rows}


def find_python_plan_nodes(df: DataFrame) -> list[str]:
    """Return the physical plan lines for nodes that run Python on executors."""
    plan = df._jdf.queryExecution().executedPlan().toString().splitlines()
    return [
        line
        for line in plan
        if any(name in line for name in ("Python", "Arrow", "Pandas"))
    ]

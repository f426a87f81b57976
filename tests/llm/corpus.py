"""Small test corpora. All texts, addresses and numbers are synthetic."""

import random
import string
from collections.abc import Iterable
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

DOCUMENTS_SCHEMA = pa.schema({"doc_id": pa.int64(), "text": pa.string()})

# Names that the operators use for intermediate or output columns.
CONFLICTING_COLUMN_NAMES = (
    *(
        "document",
        "key",
        "row",
        "file",
        "run",
        "bits",
        "hash",
        "cell",
        "label",
        "score",
        "count",
    ),
    *(
        "fingerprint",
        "ids",
        "spans",
        "lines",
        "dropped",
        "probability",
        "selected",
        "_metadata",
    ),
)

_ASCII_LOWER = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)


def ascii_lower(text: str | None) -> str:
    return (text or "").translate(_ASCII_LOWER)


def generate_prose(
    seed: int, num_words: int = 60, alphabet: str = "aeiobdklmnrst"
) -> str:
    """Generate sentences of random words from a seed."""
    rng = random.Random(seed)
    words = [
        "".join(rng.choices(alphabet, k=rng.randint(2, 8))) for _ in range(num_words)
    ]
    return " ".join(
        " ".join(words[i : i + 9]).capitalize() + "." for i in range(0, num_words, 9)
    )


def make_edge_case_rows() -> list[tuple]:
    """Build rows covering null, empty, blank, Unicode and long texts, and duplicate or null IDs."""
    return [
        (9001, None),
        (9002, ""),
        (9003, " \t\n\r\x0b\x0c "),
        (
            9004,
            "ÉCOLE İstanbul ΟΔΟΣ straße 漢字 😀 e\u0301 \u00a0\u2028\ufeff\x00 it's 12,5%",
        ),
        (9005, generate_prose(9005, 120_000)),
        (9006, "x" * 50_000),
        *[(9007, "The same row twice.")] * 2,
        (9008, "One text under a shared id."),
        (9008, "Another text under that id."),
        (None, "A row without an id."),
        (-(2**63), "The smallest id."),
    ]


def create_documents_df(
    spark: SparkSession, rows: Iterable[tuple], add_conflicting_columns: bool = True
) -> DataFrame:
    """Create a multi-partition DataFrame of (ID, text) rows, with optional conflicting columns."""
    table = pa.Table.from_pylist(
        [dict(zip(DOCUMENTS_SCHEMA.names, row)) for row in rows], DOCUMENTS_SCHEMA
    )
    extra_columns = dict.fromkeys(
        CONFLICTING_COLUMN_NAMES if add_conflicting_columns else (), F.lit("extra")
    )
    return spark.createDataFrame(table).repartition(3).withColumns(extra_columns)


def labels(spark: SparkSession, rows: Iterable[tuple]) -> DataFrame:
    return spark.createDataFrame(pa.table(list(zip(*rows)), ["doc_id", "label"]))


def read_table_rows(folder: str, name: str, *columns: str) -> list[tuple]:
    table = pq.read_table(Path(folder) / f"{name}.parquet", columns=list(columns))
    return [tuple(row.values()) for row in table.to_pylist()]


def run_corpus_sql(folder: str, query: str) -> pa.Table:
    with duckdb.connect() as conn:
        for name in ("documents", "embeddings"):
            conn.read_parquet(f"{folder}/{name}.parquet").create_view(name)
        return conn.sql(query).to_arrow_table()


def sort_rows(rows: Iterable[tuple]) -> list[tuple]:
    """Sort rows with nulls first, matching the order of ``collect_sorted_rows``."""
    return sorted(rows, key=lambda row: [(value is not None, value) for value in row])

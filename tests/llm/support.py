"""Test helpers for generating synthetic documents and collecting results."""

import os
import random
from collections.abc import Iterable
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from tokenizers import Tokenizer

from tests.support import collect_rows, create_dataframe

_SYLLABLES = "ba ne ti lo mu ra se vi do ka ché ñu ör pe zi".split()
_STOP_WORDS = "the of and to in".split()


def generate_prose(seed: object, num_words: int) -> str:
    """Generate synthetic text that passes the quality rules. Texts from different seeds share no long passage."""
    rng = random.Random(str(seed))
    words = [
        rng.choice(_STOP_WORDS) if i % 5 == 0 else "".join(rng.choices(_SYLLABLES, k=3))
        for i in range(num_words)
    ]
    return "".join(
        word + (".\n" if i % 17 == 16 else " ") for i, word in enumerate(words)
    ).rstrip()


def make_edge_case_documents() -> list[tuple[int | None, str | None]]:
    """Return (doc_id, text) rows covering nulls, blanks, unusual characters, long texts, and duplicate rows and IDs."""
    return [
        (1, None),
        (2, ""),
        (3, " \t\r\n\x0b\x0c "),
        (None, None),
        (None, generate_prose("no id", 80)),
        (4, "\x00 Ünï\u0301code 😀 İΣ 中文\u00a0\u2003x\u0085y <|endoftext|>"),
        (5, generate_prose("twice", 70)),
        (5, generate_prose("twice", 70)),
        (5, generate_prose("same id", 90)),
        (6, generate_prose("long", 60_000)),
        (7, "x" * 70_000),
        (-8, "one"),
    ]


def documents(spark: SparkSession, texts: Iterable[str | None]) -> DataFrame:
    """Create a (doc_id, text) DataFrame with sequential IDs starting at 0."""
    return create_dataframe(spark, enumerate(texts), "doc_id bigint, text string")


def collect_by_doc_id(df: DataFrame, *columns: str) -> list:
    """Collect the columns ordered by `doc_id`, as scalars for one column or tuples for several."""
    rows = [
        row[1:]
        for row in sorted(
            collect_rows(df.select("doc_id", *columns)), key=lambda row: row[0]
        )
    ]
    return [row[0] for row in rows] if len(columns) == 1 else rows


def read_stored_documents(data_dir: str) -> list[tuple[int | None, str]]:
    """Read a dataset's (doc_id, text) rows, replacing null text with an empty string."""
    table = pq.read_table(
        Path(data_dir, "documents.parquet"), columns=["doc_id", "text"]
    )
    return [(doc_id, text or "") for doc_id, text in collect_rows(table)]


def write_corpus(
    output_dir: Path, docs: Iterable[tuple], benchmark_items: Iterable[tuple] = ()
) -> str:
    """Write a dataset of (id, text) documents and benchmark items, with a page for each document."""
    docs = list(docs)
    tables = {
        "documents": (docs, ["doc_id", "text"]),
        "benchmark": (benchmark_items, ["item_id", "text"]),
        "pages": (
            [(*doc, f"https://example.org/{doc[0]}") for doc in docs],
            ["page_id", "html", "url"],
        ),
    }
    for name, (rows, columns) in tables.items():
        schema = pa.schema(
            {
                column: pa.int64() if column.endswith("_id") else pa.string()
                for column in columns
            }
        )
        table = pa.Table.from_pylist([dict(zip(columns, row)) for row in rows], schema)
        pq.write_table(table, output_dir / f"{name}.parquet")
    return str(output_dir)


def load_reference_tokenizer(name: str) -> Tokenizer:
    """Load a tokenizer directly with the `tokenizers` library."""
    return Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], name))

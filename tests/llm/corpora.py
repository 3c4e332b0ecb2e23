"""Helpers for small test corpora. All texts, hosts and URLs in these tests are synthetic."""

from __future__ import annotations

import random
import re
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq

from mailtally.llm.statements import load_sql

DOCUMENT_SCHEMA = pa.schema(
    {
        "doc_id": pa.int64(),
        "text": pa.string(),
        "source": pa.string(),
        "lang": pa.string(),
    }
)


def split_words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def make_random_text(num_words: int, seed: object, vocab_size: int = 100_000) -> str:
    """Generate a reproducible text of ``num_words`` random words."""
    rng = random.Random(str(seed))
    return " ".join(f"w{rng.randrange(vocab_size)}" for _ in range(num_words))


def replace_random_words(text: str, num_edits: int, seed: object) -> str:
    """Return the text with ``num_edits`` randomly chosen words replaced."""
    rng = random.Random(str(seed))
    words = split_words(text)
    for index in rng.sample(range(len(words)), num_edits):
        words[index] = f"edit{rng.randrange(10**9)}"
    return " ".join(words)


def table(rows: list[tuple]) -> pa.Table:
    """Build an Arrow table of documents from ``(doc_id, text[, source[, lang]])`` tuples."""
    return pa.Table.from_pylist(
        [dict(zip(DOCUMENT_SCHEMA.names, row)) for row in rows], DOCUMENT_SCHEMA
    )


def load_sample_texts(data_dir: str) -> dict[int, str]:
    documents = pq.read_table(Path(data_dir, "documents.parquet")).to_pydict()
    return dict(zip(documents["doc_id"], documents["text"]))


def run_reference_sql(name: str, data_dir: str) -> pa.Table:
    """Run the named SQL statement in DuckDB against the Parquet files in ``data_dir``."""
    with duckdb.connect() as conn:
        for path in Path(data_dir).glob("*.parquet"):
            conn.execute(f"CREATE VIEW {path.stem} AS FROM read_parquet('{path}')")
        return conn.sql(load_sql(name)).to_arrow_table()


EDGE_CASE_TEXTS = [
    None,
    "",
    " ",
    "\n\t \r\n",
    "one",
    " one ",
    "one  two\x0bthree\x0c",
    "a a a",
    "a a a a",
    "a b c a b c",
    "line\nline\n line\n \n \nline\r\nline\r\n",
    "non\u00a0breaking\u2003spaces\x1fand\x85controls\x00 stay inside words",
    "\U0001f600 e\u0301 \u0130. \u03a3\u03a3 \u4e2d\u6587\u3000 #*$%&|<>",
    "it's <|endoftext|> they'll<|startoftext|>, 12,345.6!?  \n\n x",
    "x" * 5_000,
    "echo " * 300,
    "tick tock " * 40,
]

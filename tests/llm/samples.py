"""Small test corpora and helpers. All texts defined here are synthetic."""

import base64
import hashlib
import random
import re
import string
from collections.abc import Iterable
from functools import cache
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
import tiktoken
from pyspark.sql import DataFrame, SparkSession

from cashtally.llm.bpe import get_tokenizer_path
from cashtally.llm.pretokens import SPLIT_PATTERN
from cashtally.llm.queries import RANKS_FILE
from tests.support.tables import get_sample_dir

DOCUMENTS_SCHEMA = pa.schema(
    {
        "doc_id": pa.int64(),
        "text": pa.string(),
        "lang": pa.string(),
        "source": pa.string(),
        "n_chars": pa.int64(),
    }
)
_SCHEMAS = {
    "documents": DOCUMENTS_SCHEMA,
    "benchmark": pa.schema({"item_id": pa.int64(), "text": pa.string()}),
    "labels": pa.schema({"doc_id": pa.int64(), "toxic": pa.int32()}),
}

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n\v\f",
    "One",
    "two WORDS",
    "ÉCOLE école İstanbul ſK 日本語 👩‍🔬 é x y\x1cz\x85",
    "nul\0byte it's they'RE <|endoftext|>   \n\n end ",
    "1234 5678 ... !!!",
]


def make_document_rows(texts: Iterable[str | None]) -> list[tuple]:
    """Build (doc_id, text) rows, duplicating the last text with its own ID, a null ID and ID 0."""
    rows = list(enumerate(texts))
    return [*rows, rows[-1], (None, rows[-1][1]), (0, rows[-1][1])]


def make_arrow_table(
    rows: Iterable[tuple], schema: pa.Schema = DOCUMENTS_SCHEMA
) -> pa.Table:
    """Build an Arrow table from values for the schema's leading columns; the rest are null."""
    return pa.Table.from_pylist([dict(zip(schema.names, row)) for row in rows], schema)


def make_dataframe(
    spark: SparkSession, rows: Iterable[tuple], table_name: str = "documents"
) -> DataFrame:
    """Build a DataFrame with the schema of the given corpus table."""
    return spark.createDataFrame(make_arrow_table(rows, _SCHEMAS[table_name]))


def write_corpus(corpus_dir: Path, **tables: Iterable[tuple]) -> str:
    """Write the three corpus tables, empty by default, and return their directory."""
    corpus_dir.mkdir(exist_ok=True)
    for name, schema in _SCHEMAS.items():
        pq.write_table(
            make_arrow_table(tables.get(name, []), schema),
            corpus_dir / f"{name}.parquet",
        )
    return str(corpus_dir)


def read_sample_rows(scale_factor: str, table_name: str, *columns: str) -> list[tuple]:
    """Read the given columns of a sample table as row tuples."""
    table = pq.read_table(
        f"{get_sample_dir(scale_factor)}/{table_name}.parquet", columns=list(columns)
    )
    return list(zip(*table.to_pydict().values()))


def generate_text(seed: int, n_words: int) -> str:
    """Generate a text of random words that are unlikely to repeat."""
    rng = random.Random(seed)
    return " ".join("".join(rng.choices("ghiklmnoprstu", k=5)) for _ in range(n_words))


def lower_ascii(text: str | None) -> str:
    return (text or "").translate(
        str.maketrans(string.ascii_uppercase, string.ascii_lowercase)
    )


def split_words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def sha256(data: str | bytes) -> str:
    return hashlib.sha256(data.encode() if isinstance(data, str) else data).hexdigest()


def sort_rows(rows: Iterable[tuple]) -> list[tuple]:
    """Sort rows with nulls first, matching `collect_sorted_rows`."""
    return sorted(rows, key=lambda row: [(value is not None, value) for value in row])


def build_reference_encoder(ranks: dict[bytes, int]) -> tiktoken.Encoding:
    """Build a reference tiktoken encoder that applies BPE merges in rank order."""
    return tiktoken.Encoding(
        "t", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={}
    )


@cache
def public_encoder() -> tiktoken.Encoding:
    """Return the reference encoder for the vocabulary used by the queries."""
    lines = map(bytes.split, get_tokenizer_path(RANKS_FILE).read_bytes().splitlines())
    return build_reference_encoder(
        {base64.b64decode(token): int(rank) for token, rank in lines}
    )

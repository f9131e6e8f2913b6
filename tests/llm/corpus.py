"""Helpers for building small test corpora, and a reference word tokenizer."""

import random
import re

import pyarrow as pa
import pyarrow.parquet as pq

# Extra columns whose names collide with the operators' internal columns.
CONFLICTING_COLUMNS = (
    "key",
    "row",
    "size",
    "rank",
    "code",
    "blob",
    "host",
    "kept",
    "copies",
    "findings",
    "vector",
    "a.b",
)

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n\x0b\x0c",
    "one",
    "\x00",
    "no break here",
    "ÄÖÜ İ 😀 字 é",
    " padded  words ",
]


def split_words(text):
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def random_text(seed, num_words):
    """Generate text from random synthetic words that rarely repeat."""
    rng = random.Random(seed)
    return " ".join(
        "".join(rng.choices("aeioulmnrstéß", k=rng.randint(2, 8)))
        for _ in range(num_words)
    )


def table(spark, rows, **column_types):
    """Create a three-partition DataFrame with the given columns plus ``CONFLICTING_COLUMNS``."""
    columns = {
        name: pa.array([row[i] for row in rows], dtype)
        for i, (name, dtype) in enumerate(column_types.items())
    }
    extra_columns = {
        name: pa.array(["extra"] * len(rows), pa.string())
        for name in CONFLICTING_COLUMNS
    }
    return spark.createDataFrame(pa.table({**columns, **extra_columns})).repartition(3)


def documents(spark, rows):
    """Create a documents DataFrame from ``(doc_id, text)`` or ``(doc_id, text, source)`` tuples."""
    return table(
        spark,
        [(*row, None) for row in rows],
        doc_id=pa.int64(),
        text=pa.string(),
        source=pa.string(),
    )


def pages(spark, rows):
    return table(
        spark, list(rows), page_id=pa.int64(), url=pa.string(), html=pa.string()
    )


def stored_rows(data_dir, table_name, *columns):
    arrow_table = pq.read_table(
        f"{data_dir}/{table_name}.parquet", columns=list(columns)
    )
    return [tuple(row.values()) for row in arrow_table.to_pylist()]


def sorted_rows(rows):
    """Return rows as tuples, sorted by ``repr`` so that the ordering is null-safe."""
    return sorted(map(tuple, rows), key=repr)

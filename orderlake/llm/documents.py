"""Reading documents, and streaming them through Python in Arrow batches."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

# The characters that separate words: space, and tab to carriage return.
BLANKS = " \t\n\v\f\r"


def read_documents(spark: SparkSession, source_dir: str, *columns: str) -> DataFrame:
    """The documents table; only ``columns`` (default: id and text) are scanned."""
    return spark.read.parquet(f"{source_dir.rstrip('/')}/documents.parquet").select(*(columns or ("doc_id", "text")))


def text_bytes(docs: DataFrame, text: str = "text") -> int:
    """Total UTF-8 bytes of all texts, to size partitions by."""
    return int(docs.agg(F.sum(F.octet_length(text).cast("long"))).first()[0] or 0)


def map_documents(docs: DataFrame, per_text: Callable[[Iterable[str | None]], Iterable[tuple]], schema: str,
                  doc_id: str = "doc_id", text: str = "text", rows: int = 256) -> DataFrame:
    """One output row per document: its id, then what ``per_text`` yields for its text.

    ``per_text`` is called once per task with all of its texts as a stream, so it can
    keep caches and compressors. Results leave in batches of ``rows``, so memory does
    not grow with the task. ``schema`` names the columns after ``doc_id``.
    """
    out = StructType.fromDDL(f"doc_id {docs.schema[doc_id].dataType.simpleString()}, {schema}")
    arrow = to_arrow_schema(out)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        ids: list = []

        def texts() -> Iterator[str | None]:
            for batch in batches:
                for start in range(0, batch.num_rows, rows):
                    part = batch.slice(start, rows)
                    ids.extend(part.column(0).to_pylist())
                    yield from part.column(1).to_pylist()

        done: list[tuple] = []
        for result in per_text(texts()):
            done.append(result)
            if len(done) >= rows:
                yield _batch(ids[:len(done)], done, arrow)
                del ids[:len(done)]
                done = []
        if done:
            yield _batch(ids[:len(done)], done, arrow)

    return docs.select(doc_id, text).mapInArrow(run, out)


def _batch(ids: list, rows: list[tuple], schema: pa.Schema) -> pa.RecordBatch:
    columns = [ids, *map(list, zip(*rows, strict=True))]
    return pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(columns, schema, strict=True)], schema=schema)


def keep_documents(docs: DataFrame, keep: Callable[[str | None], bool], text: str = "text") -> DataFrame:
    """The rows of ``docs``, all columns unchanged, whose text ``keep`` accepts."""
    position = docs.columns.index(text)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start in range(0, batch.num_rows, 256):
                part = batch.slice(start, 256)
                yield part.filter(pa.array([keep(t) for t in part.column(position).to_pylist()], pa.bool_()))

    return docs.mapInArrow(run, docs.schema)

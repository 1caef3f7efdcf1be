"""Documents stored once as numbered chunks on shared storage.

Operators that look at every text several times would otherwise send all texts through a shuffle
for each look. Here only small messages about a chunk travel; the task that gets them reads the
chunk's texts from the shared folder.
"""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
import pyarrow.parquet as pq
from pyarrow import fs
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quarry.llm.shared_files import locate

CHUNK_BYTES = 24 << 20


def store_chunks(docs: DataFrame, folder: str, id_col: str = "doc_id", text_col: str = "text",
                 chunk_bytes: int = CHUNK_BYTES) -> tuple[DataFrame, int]:
    """Write (id, text) in chunks of about ``chunk_bytes`` bytes; return their numbers
    and the size of all texts.

    A chunk never holds rows of two tasks, so no row moves between machines.
    """
    total, n = docs.agg(F.sum(F.octet_length(text_col)), F.count(F.lit(1))).first()
    each = max(1, chunk_bytes * n // max(total or 0, 1))
    row = F.monotonically_increasing_id()
    within = F.floor(row.bitwiseAND(F.lit((1 << 33) - 1)) / each)
    (docs.select(F.col(id_col).alias("id"), F.coalesce(text_col, F.lit("")).alias("text"),
                 (F.shiftright(row, 33) * (1 << 24) + within).alias("chunk"))
     .write.partitionBy("chunk").option("compression", "zstd").parquet(folder))
    spark = docs.sparkSession
    stored = spark.read.schema("id bigint, text string, chunk bigint").parquet(folder)
    return stored.select("chunk").distinct(), total or 0


def read_chunk(folder: str, chunk: int) -> Iterator[pa.RecordBatch]:
    """The (id, text) rows of one chunk, always in the same order."""
    files, root = locate(folder)
    found = files.get_file_info(fs.FileSelector(f"{root}/chunk={chunk}"))
    for info in sorted(found, key=lambda f: f.path):
        if info.base_name.endswith(".parquet"):
            with files.open_input_file(info.path) as file:
                yield from pq.ParquetFile(file).iter_batches(2048, columns=["id", "text"])

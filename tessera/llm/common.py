"""What several corpus operators share: white space, packed rows, checkpoints and batches."""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tessera.config import new_version, shared_dir, store_path

# ASCII white space: the only characters that separate words or that normalising replaces.
SPACE = r"[\x20\x09-\x0D]"
WORD = r"[^\x20\x09-\x0D]+"

# Text handed to numpy at once; bounds the memory of a Python worker.
BATCH_BYTES = 2_000_000


def checkpointed(df: DataFrame) -> DataFrame:
    """`df` materialised in the shared checkpoint folder, its lineage cut."""
    shared_dir(df.sparkSession)
    return df.checkpoint()


def written(df: DataFrame) -> DataFrame:
    """`df` as a Parquet table in the shared store: smaller than a checkpoint, and read by column."""
    path = store_path(df.sparkSession, "corpus", new_version())
    df.write.parquet(path)
    return df.sparkSession.read.parquet(path)


def packed(docs: DataFrame, name: str = "doc") -> DataFrame:
    """All columns of `docs` in one struct, so that columns added beside it cannot clash."""
    return docs.select(F.struct(*[docs[f"`{c}`"] for c in docs.columns]).alias(name))


def words(text: Column) -> Column:
    """The words of a text as an array; none for a null or blank text."""
    spaced = F.translate(F.coalesce(text, F.lit("")), "\t\n\x0b\f\r", "     ")
    return F.array_remove(F.split(spaced, " "), "")


def byte_table(kept: bytes) -> bytes:
    """Translates UTF-8 text so that splitting it at spaces gives its words.

    Words consist of the ASCII characters in `kept` and of all others beyond ASCII; A-Z become lower case."""
    return bytes(b if b >= 128 or b in kept else b + 32 if b + 32 in kept and 65 <= b <= 90 else 32 for b in range(256))


def slices(batches: Iterator[pa.RecordBatch], column: str, limit: int = BATCH_BYTES) -> Iterator[pa.RecordBatch]:
    """The same rows in batches whose `column` holds about `limit` bytes of text, or one row."""
    for batch in batches:
        start, held = 0, 0
        sizes = pc.binary_length(batch.column(column)).to_pylist()
        for i, size in enumerate(sizes):
            if held and held + (size or 0) > limit:
                yield batch.slice(start, i - start)
                start, held = i, 0
            held += size or 0
        if start < batch.num_rows:
            yield batch.slice(start)

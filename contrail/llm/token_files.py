"""Token ids of documents in flat binary files with 64-bit document offsets.

A folder holds pairs of files. ``N.bin`` has the ids of its documents end to end, as little-endian unsigned
16-bit integers, or 32-bit ones for vocabularies above 65,536. ``N.idx`` has three runs of little-endian
64-bit integers, each as long as there are documents: their ids, and where each one's tokens begin and end,
counted from the start of ``N.bin``. The manifest, a Parquet table, lists the files in document order with
the tokens that precede each.
"""

from __future__ import annotations

import uuid
import zlib
from collections.abc import Iterator
from functools import partial

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from contrail.llm.storage import file_system, new_folder, stored
from contrail.llm.word_ids import vocabulary_path, word_encoder
from contrail.session import ship_package
from contrail.sources.tables import table_path

END_ID = 1
# Stands for a null document id, which no real id uses.
NO_ID = np.iinfo(np.int64).min


def _write(batches: Iterator[pa.RecordBatch], folder: str, vocabulary: str, end_id: int) -> Iterator[pa.RecordBatch]:
    """Writes one pair of files from a partition's documents; a repeated attempt takes names of its own."""
    encoder = word_encoder(vocabulary)
    kind = np.uint16 if encoder.size <= 1 << 16 else np.uint32
    end = np.array([end_id], kind).tobytes()
    files, root = file_system(folder)
    name = uuid.uuid4().hex
    files.create_dir(root, recursive=True)
    ids, ends, written = [], [], 0
    with files.open_output_stream(f"{root}/{name}.bin") as out:
        for batch in batches:
            for doc_id, text in zip(batch.column(0).to_pylist(), batch.column(1)):
                tokens = np.frombuffer(encoder.encode(text.as_py()), np.uint32).astype(kind).tobytes() + end
                out.write(tokens)
                written += len(tokens) // kind().itemsize
                ids.append(NO_ID if doc_id is None else doc_id)
                ends.append(written)
    if not ids:
        return
    with files.open_output_stream(f"{root}/{name}.idx") as out:
        out.write(np.array([ids, [0, *ends[:-1]], ends], np.int64).tobytes())
    row = {"part": [TaskContext.get().partitionId()], "name": [name], "width": [kind().itemsize], "n_tokens": [written]}
    yield pa.RecordBatch.from_pydict(row, pa.schema([("part", pa.int32()), ("name", pa.string()), ("width", pa.int32()), ("n_tokens", pa.int64())]))


def write_token_files(df: DataFrame, folder: str, vocabulary: str, end_id: int = END_ID) -> DataFrame:
    """Writes the texts' ids to ``folder`` in ascending ``doc_id`` order and returns the manifest.

    ``df`` needs ``doc_id`` and ``text``; other columns are ignored. Null texts count as empty and hold only
    the end id. A null doc_id comes first; rows with equal ids keep a place each. Each file's base, the tokens
    before it, is a prefix sum over the files. No rows: no files and an empty manifest.
    """
    ship_package(df.sparkSession)
    ordered = df.select("doc_id", "text").repartitionByRange("doc_id").sortWithinPartitions("doc_id")
    written = ordered.mapInArrow(
        partial(_write, folder=folder, vocabulary=vocabulary, end_id=end_id),
        "part int, name string, width int, n_tokens long",
    )
    before = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    return stored(written, "token-files").withColumn("base", F.coalesce(F.sum("n_tokens").over(before), F.lit(0)))


def _mapped(folder: str, name: str, kind: type) -> np.ndarray:
    """A file's integers, memory-mapped where the file system allows it."""
    files, path = file_system(f"{folder}/{name}")
    if files.type_name == "local":
        return np.memmap(path, kind, "r")
    with files.open_input_file(path) as file:
        return np.frombuffer(file.read_buffer(), kind)


def _read(batches: Iterator[pd.DataFrame], folder: str) -> Iterator[pd.DataFrame]:
    for batch in batches:
        for part in batch.itertuples():
            ids, starts, ends = _mapped(folder, f"{part.name}.idx", np.int64).reshape(3, -1)
            tokens = _mapped(folder, f"{part.name}.bin", np.uint16 if part.width == 2 else np.uint32)
            sums = [zlib.crc32(tokens[a:b].astype("<u4").tobytes()) for a, b in zip(starts, ends)]
            yield pd.DataFrame(
                {
                    "doc_id": pd.array(np.asarray(ids), "Int64").copy(),
                    "start": part.base + starts,
                    "n_tokens": ends - starts,
                    "ids_crc32": np.array(sums, np.int64),
                }
            ).replace({"doc_id": {NO_ID: None}})


def read_token_files(manifest: DataFrame, folder: str) -> DataFrame:
    """Each document of the files: its id, the tokens before it in all files, its length and its ids' checksum."""
    ship_package(manifest.sparkSession)
    return manifest.repartition("name").mapInPandas(
        partial(_read, folder=folder), "doc_id long, start long, n_tokens long, ids_crc32 long"
    )


def token_files(spark: SparkSession, base_dir: str) -> DataFrame:
    """Writes all documents as token files, each closed by the end id, and reads every document back from them."""
    folder = new_folder(spark, "tokens")
    documents = spark.read.parquet(table_path(base_dir, "documents"))
    return read_token_files(write_token_files(documents, folder, vocabulary_path()), folder)

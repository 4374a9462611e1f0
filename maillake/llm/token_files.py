"""Token-id files: documents in ascending order, ids packed with Simple-8b, read back in bulk.

Every range of document ids is written by one task as numbered files of bounded size. A file
holds the document ids, the token count of each document and the packed token ids.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyarrow import fs
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from maillake.llm import simple8b
from maillake.llm.shared import materialize, text_slices, with_workers
from maillake.llm.tokens import encoder

#: Token ids in one file, give or take one batch of texts.
FILE_IDS = 4_000_000


def _filesystem(folder: str) -> tuple[fs.FileSystem, str]:
    return fs.FileSystem.from_uri(folder) if "://" in folder or folder.startswith("file:") else (
        fs.LocalFileSystem(), folder)


def write_token_files(docs: DataFrame, definition: str, folder: str,
                      end_id: int) -> DataFrame:
    """Encode every document, closed by ``end_id``, into files under ``folder``.

    Returns one row per file: its name and the number of ids in all files before it. Files take
    their names from the task's place in document order, appear only when complete, and are the
    same again when a task is repeated. Rows without a ``doc_id`` come first; rows that share one
    are ordered by their text.
    """
    def write(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokens, (store, root) = encoder(definition), _filesystem(folder)
        task = TaskContext.get()
        store.create_dir(root, recursive=True)
        held: list[tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]] = []
        number = 0

        def flush() -> pa.RecordBatch:
            nonlocal number
            docs_, known, sizes, ids = (np.concatenate(part) for part in zip(*held))
            name = f"{task.partitionId():06d}-{number:06d}.s8b"
            partial = f"{root}/_{name}.{task.taskAttemptId()}"
            with store.open_output_stream(partial) as out:
                out.write(simple8b.to_bytes([docs_, known, sizes], simple8b.pack(ids)))
            store.move(partial, f"{root}/{name}")
            number += 1
            held.clear()
            return pa.RecordBatch.from_pydict({"file": [name], "ids": [int(sizes.sum())]})

        for batch, texts in text_slices(batches):
            ids, sizes = tokens.encode(texts)
            column = batch.column("doc_id")
            held.append((np.asarray(column.fill_null(0)), np.asarray(column.is_valid()).astype("i8"),
                         sizes + 1, np.insert(ids, np.cumsum(sizes), end_id)))
            if sum(len(part[3]) for part in held) >= FILE_IDS:
                yield flush()
        if held:
            yield flush()

    rows = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text"))
    ordered = rows.repartitionByRange("doc_id").sortWithinPartitions("doc_id", F.xxhash64("text"))
    files = materialize(with_workers(ordered).mapInArrow(write, "file string, ids long"), "files")
    # One row per file of millions of ids: small enough to be summed in one task.
    earlier = Window.orderBy("file").rowsBetween(Window.unboundedPreceding, -1)
    return files.select("file", F.coalesce(F.sum("ids").over(earlier), F.lit(0)).alias("before"))


def read_token_files(files: DataFrame, folder: str) -> DataFrame:
    """Per document in the files: where its ids start among all ids, their number and checksum."""
    def read(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for content, before in zip(batch.column("content"), batch.column("before")):
                (docs_, known, sizes), packed = simple8b.from_bytes(content.as_py())
                ids = simple8b.unpack(packed).astype("<u4")
                ends = np.cumsum(sizes)
                crc = [zlib.crc32(ids[a:b]) for a, b in zip((ends - sizes).tolist(), ends.tolist())]
                yield pa.RecordBatch.from_arrays(
                    [pa.array(docs_, pa.int64(), mask=known == 0),
                     pa.array(ends - sizes + before.as_py(), pa.int64()),
                     pa.array(sizes, pa.int64()), pa.array(crc, pa.int64())],
                    names=["doc_id", "start", "n_tokens", "ids_crc32"])

    stored = (files.sparkSession.read.format("binaryFile").option("pathGlobFilter", "*.s8b")
              .load(folder).select(F.substring_index("path", "/", -1).alias("file"), "content"))
    rows = stored.join(F.broadcast(files), "file").select("content", "before")
    return with_workers(rows).mapInArrow(
        read, "doc_id long, start long, n_tokens long, ids_crc32 long")


def token_file_index(docs: DataFrame, definition: str, folder: str, end_id: int = 2) -> DataFrame:
    """Write ``docs`` as token files to the new folder ``folder`` and index what they hold.

    A null text counts as empty and has only its end id; an empty table has no files and gives no
    rows. Repeated rows are written each, and other columns are ignored.
    """
    files = write_token_files(docs, definition, folder, end_id)
    if files.isEmpty():
        return files.sparkSession.createDataFrame(
            [], "doc_id long, start long, n_tokens long, ids_crc32 long")
    return read_token_files(files, folder)

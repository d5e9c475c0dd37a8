"""Binary token files: flat unsigned ids with 64-bit document offsets, read by memory map.

A dataset is a folder of parts.  Each part holds ``.ids`` (all ids of its
documents, as the smallest unsigned type the vocabulary fits), ``.offsets``
(unsigned 64-bit, where each document begins in the part, and its end) and
``.docs`` (signed 64-bit document ids).  ``manifest`` lists the parts that count.
The place of a part in the whole corpus is the sum of all tokens in the parts
before it.

Every attempt of a task writes files under names of its own and reports them in
the manifest, which Spark commits once per task, so lost executors and repeated
attempts leave no wrong data; unlisted files are ignored.
"""

from __future__ import annotations

import uuid
import zlib

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.fs as pafs
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cinerank.llm.textblocks import long_array, text_blocks
from cinerank.llm.tokens import default_tokenizer, encoder
from cinerank.session import work_dir
from cinerank.sources.tables import read_table

END_ID = 1
NULL_ID = -2**63
MANIFEST = "part int, name string, id_type string, n_docs long, n_tokens long"
READ_DOCUMENTS = 20_000


def _files(path: str) -> tuple[pafs.FileSystem, str]:
    """File system and plain path of a URI; local files are opened as memory maps."""
    if path.startswith("file:") or "://" not in path:
        plain = path.removeprefix("file:")
        return pafs.LocalFileSystem(use_mmap=True), "/" + plain.lstrip("/")
    return pafs.FileSystem.from_uri(path)


def write_token_files(documents: DataFrame, path: str, tokenizer: str, end_id: int = END_ID) -> DataFrame:
    """Encode whole texts and write them in ascending ``doc_id`` order; return the manifest.

    Null ids come first, documents that share an id follow each other, a null or
    empty text is the end id alone, and columns besides ``doc_id`` and ``text``
    are ignored.  An empty table gives an empty manifest.
    """
    def write(batches):
        encode = encoder(tokenizer)
        id_type = np.dtype("<u2" if encode.vocabulary <= 1 << 16 else "<u4")
        fs, folder = _files(path)
        part = TaskContext.get().partitionId()
        name = f"part-{part:06d}-{uuid.uuid4().hex[:12]}"
        sink, bounds, docs, total = None, [np.zeros(1, "<u8")], [], 0
        for block in text_blocks(batches):
            if sink is None:
                fs.create_dir(folder, recursive=True)
                sink = fs.open_output_stream(f"{folder}/{name}.ids")
            ids, offsets = encode.encode(block.column("text"), end_id)
            sink.write(ids.astype(id_type))
            bounds.append((offsets[1:] + total).astype("<u8"))
            docs.append(block.column("doc_id").fill_null(NULL_ID).to_numpy(zero_copy_only=False).astype("<i8"))
            total += len(ids)
        if sink is None:
            return
        sink.close()
        for kind, arrays in (("offsets", bounds), ("docs", docs)):
            with fs.open_output_stream(f"{folder}/{name}.{kind}") as out:
                out.write(np.concatenate(arrays))
        yield pa.RecordBatch.from_pydict(
            {"part": [part], "name": [name], "id_type": [id_type.str],
             "n_docs": [sum(map(len, docs))], "n_tokens": [total]},
            pa.schema([("part", pa.int32()), ("name", pa.string()), ("id_type", pa.string()),
                       ("n_docs", pa.int64()), ("n_tokens", pa.int64())]))

    spark = documents.sparkSession
    ordered = documents.select(F.col("doc_id").cast("long"), F.col("text").cast("string"))
    ordered = ordered.repartitionByRange("doc_id").sortWithinPartitions("doc_id", "text")
    ordered.mapInArrow(write, MANIFEST).write.parquet(f"{path}/manifest")
    return spark.read.schema(MANIFEST).parquet(f"{path}/manifest")


def read_token_files(spark: SparkSession, path: str, with_ids: bool = False) -> DataFrame:
    """Read a dataset back: ``doc_id, start, n_tokens, ids_crc32`` and, on request, ``ids``.

    ``start`` counts the ids of all documents before.  The manifest has one row
    per file, and the driver sums it into the base of each file.
    """
    def read(frames):
        fs, folder = _files(path)
        load = lambda name, kind: fs.open_input_file(f"{folder}/{name}.{kind}").read_buffer()
        for frame in frames:
            for name, id_type, base in zip(frame["name"], frame["id_type"], frame["base"]):
                ids = np.frombuffer(load(name, "ids"), id_type)
                bounds = np.frombuffer(load(name, "offsets"), "<u8").astype(np.int64)
                docs = np.frombuffer(load(name, "docs"), "<i8")
                for a in range(0, len(docs), READ_DOCUMENTS):
                    doc = docs[a:a + READ_DOCUMENTS]
                    cut = bounds[a:a + len(doc) + 1]
                    texts = [ids[s:e].astype("<u4") for s, e in zip(cut[:-1], cut[1:])]
                    out = {"doc_id": pd.Series(doc, dtype="Int64").mask(doc == NULL_ID),
                           "start": base + cut[:-1], "n_tokens": np.diff(cut),
                           "ids_crc32": [zlib.crc32(t) for t in texts]}
                    if with_ids:
                        out["ids"] = [t.astype(np.int32) for t in texts]
                    yield pd.DataFrame(out)

    parts = spark.read.schema(MANIFEST).parquet(f"{path}/manifest").orderBy("part").toPandas()
    parts["base"] = parts["n_tokens"].cumsum() - parts["n_tokens"]
    schema = "doc_id long, start long, n_tokens long, ids_crc32 long" + (", ids array<int>" if with_ids else "")
    listed = spark.createDataFrame(parts[["name", "id_type", "base"]], "name string, id_type string, base long")
    return listed.mapInPandas(read, schema)


def token_file_digest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the ``documents`` table as token files and read every document back."""
    path = work_dir(spark, "token-files")
    write_token_files(read_table(spark, data_dir, "documents"), path, default_tokenizer())
    return read_token_files(spark, path)

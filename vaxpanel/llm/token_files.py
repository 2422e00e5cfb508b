"""Store token ids as flat binary files that a training job can map into memory.

Documents are written in the order of their ids, cut into parts of consecutive
documents.  Each part has three files without headers, little-endian:

* ``<part>.ids``: the token ids of all its documents, one after another, 16-bit unsigned;
* ``<part>.offsets``: where each document starts in the part, and where the last one ends, 64-bit unsigned;
* ``<part>.documents``: the ids of its documents, 64-bit signed.

``index.json`` lists the parts in order with their numbers of documents and
tokens and, as prefix sums of these, the number of tokens before each part.  So
a document's place in the whole corpus is the base of its part plus its offset.

Every task writes files under names of its own, and only those of the tasks whose
results count are listed: a repeated or lost task leaves files that nobody reads.

Defined results: each document ends with the end token, so a null or empty text is
that token alone; documents without an id come first; rows that share an id are
ordered by a hash of their text, and repeated rows are all written; an empty table
gives an index without parts.
"""

from __future__ import annotations

import json
import os
import uuid
from collections.abc import Iterable, Iterator
from itertools import accumulate
from urllib.parse import urlsplit

import numpy as np
import pyarrow as pa
from pyarrow import fs
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vaxpanel.llm.packing import END_ID, byte_bpe

ID_TYPE, OFFSET_TYPE, DOCUMENT_TYPE = "<u2", "<u8", "<i8"
#: Documents are read back in batches of about this many tokens.
TOKENS_PER_BATCH = 1 << 22


def _open_folder(folder: str) -> tuple[fs.FileSystem, str]:
    """The file system that holds ``folder``, and its path there; local files are mapped into memory."""
    parts = urlsplit(folder)
    if parts.scheme in ("", "file"):
        return fs.LocalFileSystem(use_mmap=True), parts.path
    return fs.FileSystem.from_uri(folder)


def write_tokens(docs: DataFrame, folder: str, tokenizer_dir: str | None = None,
                 id_column: str = "doc_id", text_column: str = "text") -> None:
    """Tokenize all documents and write them to ``folder``, which every machine must reach and which must be new.

    ``tokenizer_dir`` holds ``byte_bpe_50k.tiktoken`` on every machine; without it
    the environment variable TOKENIZER_DIR names the folder.  Ids are whole numbers.
    """
    rank_file = os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")
    files, root = _open_folder(folder)
    files.create_dir(root)
    if files.get_file_info(f"{root}/index.json").type != fs.FileType.NotFound:
        raise FileExistsError(f"{folder} already holds token files")

    def written(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoding, (files, root) = byte_bpe(rank_file), _open_folder(folder)
        part, name = TaskContext.get().partitionId(), uuid.uuid4().hex
        ends, unnamed = [0], 0
        with (files.open_output_stream(f"{root}/{name}.ids") as ids_file,
              files.open_output_stream(f"{root}/{name}.documents") as documents_file):
            for batch in batches:
                for text in batch.column(1):
                    ids = np.append(encoding.encode_to_numpy(text.as_py() or ""), END_ID).astype(ID_TYPE)
                    ids_file.write(ids.tobytes())
                    ends.append(ends[-1] + len(ids))
                unnamed += batch.column(0).null_count
                documents_file.write(batch.column(0).fill_null(0).to_numpy().astype(DOCUMENT_TYPE).tobytes())
        with files.open_output_stream(f"{root}/{name}.offsets") as offsets_file:
            offsets_file.write(np.array(ends, OFFSET_TYPE).tobytes())
        yield pa.RecordBatch.from_pylist([{"part": part, "name": name, "documents": len(ends) - 1,
                                           "without_id": unnamed, "tokens": ends[-1]}] if ends[1:] else [],
                                         schema=counts)

    counts = pa.schema([("part", pa.int32()), ("name", pa.string()),
                        *((c, pa.int64()) for c in ("documents", "without_id", "tokens"))])
    order = [F.col("id").asc_nulls_first(), F.xxhash64("text")]
    ordered = (docs.select(F.col(id_column).cast("long").alias("id"), F.col(text_column).alias("text"))
               .repartitionByRange(*order).sortWithinPartitions(*order, "text"))
    parts = [row.asDict() for row in ordered.mapInArrow(
        written, "part int, name string, documents long, without_id long, tokens long").collect()]
    parts.sort(key=lambda part: part.pop("part"))
    for part, before in zip(parts, accumulate((p["tokens"] for p in parts), initial=0)):
        part["tokens_before"] = before
    with files.open_output_stream(f"{root}/index.json") as index:
        index.write(json.dumps({"parts": parts}, indent=1).encode())


def _documents(folder: str, part: dict) -> Iterator[pa.RecordBatch]:
    """The documents of one part, from its mapped files."""
    files, root = _open_folder(folder)

    def mapped(kind: str, dtype: str) -> np.ndarray:
        with files.open_input_file(f"{root}/{part['name']}.{kind}") as file:
            return np.frombuffer(file.read_buffer(), dtype)

    ids, offsets = mapped("ids", ID_TYPE), mapped("offsets", OFFSET_TYPE).astype(np.int64)
    names = mapped("documents", DOCUMENT_TYPE)
    first = 0
    while first < len(names):
        last = max(first + 1, int(np.searchsorted(offsets, offsets[first] + TOKENS_PER_BATCH, side="right")) - 1)
        bounds = offsets[first:last + 1]
        wide = ids[bounds[0]:bounds[-1]].astype("<u4")
        cuts = pa.py_buffer(((bounds - bounds[0]) * 4).astype("<i8").tobytes())
        yield pa.RecordBatch.from_arrays([
            pa.array(names[first:last], mask=np.arange(first, last) < part["without_id"]),
            pa.array(bounds[:-1] + part["tokens_before"]), pa.array(np.diff(bounds)),
            pa.Array.from_buffers(pa.large_binary(), last - first, [None, cuts, pa.py_buffer(wide)]).cast(pa.binary()),
        ], names=["doc_id", "start", "n_tokens", "ids"])
        first = last


def read_tokens(spark: SparkSession, folder: str) -> DataFrame:
    """One row per document of :func:`write_tokens`, one task for each part.

    ``start`` counts the tokens of all documents before it, ``n_tokens`` includes the
    end token, and ``ids`` holds the token ids as 32-bit unsigned integers, little-endian.
    """
    files, root = _open_folder(folder)
    with files.open_input_file(f"{root}/index.json") as index:
        parts = json.loads(index.read())["parts"]

    def read(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for number in batch.column(0).to_pylist():
                yield from _documents(folder, parts[number])

    return spark.range(0, len(parts), 1, max(1, len(parts))).mapInArrow(
        read, "doc_id long, start long, n_tokens long, ids binary")

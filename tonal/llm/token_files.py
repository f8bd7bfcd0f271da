"""Token ids of documents in binary files with constant-time access by document key.

Documents are encoded in ascending order of ``doc_id`` and written as shards. A shard is two files:
``<name>.ids`` holds the ids of its documents one after the other, as little-endian unsigned 16-bit or
32-bit integers, and ``<name>.npz`` the index that finds a document's ids from its key (``keyindex``).
A task that runs again writes new files; only files named in the returned manifest count.
"""

from __future__ import annotations

import io
import os
import uuid
import zlib
from collections.abc import Iterator
from functools import lru_cache
from itertools import chain

import numpy as np
import pandas as pd
import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame, Window, functions as F
from tokenizers import Tokenizer

from tonal.session import run_folder

from .keyindex import KeyIndex
from .stored import stored
from .textbytes import BYTE_CODES, TextSlice, find_words, mix, text_slices

#: Id that ends every document.
END_ID = 1
#: Words whose ids a process remembers; beyond that it starts anew.
REMEMBERED_WORDS = 1_500_000


class TextEncoder:
    """Encodes slices of texts with a ``tokenizers`` file, each distinct word once where that is exact."""

    def __init__(self, path: str):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        self.tokenizer = Tokenizer.from_file(path)
        self.by_word = self._ids([" a  b.\n"]) == [self._ids(["a"])[0] + self._ids(["b."])[0]]
        self.type = np.dtype("<u2" if self.tokenizer.get_vocab_size() <= 1 << 16 else "<u4")
        self.known: dict[int, bytes] = {}

    def _ids(self, texts: list[str]) -> list[list[int]]:
        return [e.ids for e in self.tokenizer.encode_batch_fast(texts, add_special_tokens=False)]

    def encode(self, text: TextSlice) -> tuple[np.ndarray, np.ndarray]:
        """The ids of all rows in a row, each with ``END_ID``, and the number of ids per row."""
        if not self.by_word:
            rows = [text.data[a:b].tobytes().decode() for a, b in zip(text.offsets[:-1], text.offsets[1:], strict=True)]
            encoded = [[*ids, END_ID] for ids in self._ids(rows)]
            return np.array([i for ids in encoded for i in ids], self.type), np.array([len(ids) for ids in encoded])
        words = find_words(text, BYTE_CODES)
        place, hashes = pd.factorize(words.hashes)
        first = np.flatnonzero(np.diff(np.maximum.accumulate(place), prepend=-1))
        keys = hashes.tolist()
        if len(self.known) > REMEMBERED_WORDS:
            self.known.clear()
        encoded = list(map(self.known.get, keys))
        new = [n for n, ids in enumerate(encoded) if ids is None]
        data = text.data.tobytes()
        spans = zip(words.starts[first[new]].tolist(), words.ends[first[new]].tolist(), strict=True)
        found = self._ids([data[a:b].decode() for a, b in spans])
        joined = np.fromiter(chain.from_iterable(found), self.type).tobytes()
        cuts = (np.cumsum([0, *map(len, found)]) * self.type.itemsize).tolist()
        for n, a, b in zip(new, cuts[:-1], cuts[1:], strict=True):
            encoded[n] = self.known[keys[n]] = joined[a:b]
        encoded.append(np.array([END_ID], self.type).tobytes())
        sizes = np.fromiter(map(len, encoded), np.int64, len(encoded)) // self.type.itemsize
        flat = np.frombuffer(b"".join(encoded), self.type)

        order = np.insert(place, words.first[1:], len(keys))
        lengths = sizes[order]
        ends = np.cumsum(lengths)
        at = np.arange(ends[-1]) - np.repeat(ends - lengths - (np.cumsum(sizes) - sizes)[order], lengths)
        row_ends = ends[words.first[1:] + np.arange(len(text))]
        return flat[at], np.diff(row_ends, prepend=0)


#: One encoder per file and process: Python workers serve many tasks and keep their remembered words.
encoder = lru_cache(1)(TextEncoder)


def document_keys(doc_ids: pa.Array, occurrence: np.ndarray) -> np.ndarray:
    """Distinct keys for the documents of a shard: the id, and how often it came before."""
    missing = doc_ids.is_null().to_numpy(zero_copy_only=False).astype(np.uint64)
    ids = doc_ids.fill_null(0).to_numpy().astype(np.int64).view(np.uint64)
    return mix(ids + np.uint64(0x9E3779B97F4A7C15) * missing) + mix(occurrence.astype(np.uint64)) - mix(np.zeros(1, np.uint64))


class Shard:
    """Keyed access to the ids of a written shard."""

    def __init__(self, folder: str, name: str):
        files, path = fs.FileSystem.from_uri(folder)
        with files.open_input_stream(f"{path}/{name}.npz") as file:
            stored_index = np.load(io.BytesIO(file.read()))
        bits = np.unpackbits(stored_index["bits"], count=int(stored_index["sizes"].sum())).astype(bool)
        self.index = KeyIndex(stored_index["sizes"], bits, stored_index["fingerprints"])
        self.starts, self.lengths, self.type = stored_index["starts"], stored_index["lengths"], np.dtype(str(stored_index["type"]))
        self.payload = files.open_input_file(f"{path}/{name}.ids")

    def find(self, keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Where the ids of each key start in the shard, and how many there are; -1 and 0 if unknown."""
        places = self.index.places(keys)
        if not len(self.starts):
            return places, np.zeros(len(keys), np.int64)
        return np.where(places < 0, -1, self.starts[places]), np.where(places < 0, 0, self.lengths[places])

    def read(self, start: int, length: int) -> np.ndarray:
        self.payload.seek(start * self.type.itemsize)
        return np.frombuffer(self.payload.read(length * self.type.itemsize), self.type)


def _write(batches: Iterator[pa.RecordBatch], folder: str, tokenizer: str) -> Iterator[pa.RecordBatch]:
    """Write one shard from a sorted partition; yield its documents."""
    known, name = encoder(tokenizer), uuid.uuid4().hex
    files, path = fs.FileSystem.from_uri(folder)
    files.create_dir(path, recursive=True)
    keys, lengths, last, seen = [], [], object(), 0
    with files.open_output_stream(f"{path}/{name}.ids") as payload:
        for batch in batches:
            occurrence = np.zeros(len(batch), np.int64)
            for n, doc_id in enumerate(batch.column(0).to_pylist()):
                seen = seen + 1 if doc_id == last else 0
                occurrence[n], last = seen, doc_id
            keys.append(document_keys(batch.column(0), occurrence))
            for text in text_slices(batch.column(1)):
                ids, sizes = known.encode(text)
                payload.write(ids.tobytes())
                lengths.append(sizes)
            names = pa.array([name] * len(batch))
            yield pa.RecordBatch.from_arrays([names, batch.column(0), pa.array(occurrence)], ["shard", "doc_id", "occurrence"])
    if not keys:
        return
    keys, lengths = np.concatenate(keys), np.concatenate([*lengths, np.empty(0, np.int64)])
    index = KeyIndex.build(keys)
    places = index.places(keys)
    starts, sizes = np.zeros(len(keys), np.int64), np.zeros(len(keys), np.int64)
    starts[places], sizes[places] = np.cumsum(lengths) - lengths, lengths
    held = io.BytesIO()
    np.savez(
        held, sizes=index.sizes, bits=np.packbits(index.bits), fingerprints=index.fingerprints,
        starts=starts, lengths=sizes, type=known.type.str,
    )
    with files.open_output_stream(f"{path}/{name}.npz") as file:
        file.write(held.getvalue())


def write_token_files(docs: DataFrame, tokenizer: str, folder: str) -> DataFrame:
    """Encode ``docs (doc_id, text)`` into shards in ``folder``; return the manifest.

    The manifest has a row per document, ``shard, doc_id, occurrence``: the latter counts rows of the
    same ``doc_id`` within the shard. Shards cover ranges of ``doc_id``; null ids come first. A null
    or empty text has only the end id. ``tokenizer`` is the path of a ``tokenizers`` file that every
    executor can read.
    """
    rows = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
    tie = F.xxhash64("text")
    ranged = rows.repartitionByRange("doc_id", tie).sortWithinPartitions("doc_id", tie)
    manifest = ranged.mapInArrow(lambda batches: _write(batches, folder, tokenizer), "shard string, doc_id long, occurrence long")
    return stored(manifest, "token-manifest")


def _read(batches: Iterator[pa.RecordBatch], folder: str) -> Iterator[pa.RecordBatch]:
    name, shard = None, None
    for batch in batches:
        shards = batch["shard"].to_pylist()
        cuts = [n for n in range(len(shards)) if n == 0 or shards[n] != shards[n - 1]] + [len(shards)]
        for a, b in zip(cuts[:-1], cuts[1:], strict=True):
            if shards[a] != name:
                name, shard = shards[a], Shard(folder, shards[a])
            part = batch.slice(a, b - a)
            starts, lengths = shard.find(document_keys(part["doc_id"], part["occurrence"].to_numpy()))
            sums = [zlib.crc32(shard.read(*span).astype("<u4")) for span in zip(starts.tolist(), lengths.tolist(), strict=True)]
            columns = [part["shard"], part["doc_id"], pa.array(starts), pa.array(lengths), pa.array(sums, pa.int64())]
            yield pa.RecordBatch.from_arrays(columns, ["shard", "doc_id", "at", "n_tokens", "ids_crc32"])


def read_token_files(manifest: DataFrame, folder: str) -> DataFrame:
    """Look up every document of a manifest: ``doc_id, start, n_tokens, ids_crc32``.

    ``start`` counts the ids of all documents before it, over all shards; ``ids_crc32`` is the checksum
    of its ids as little-endian unsigned 32-bit integers.
    """
    schema = "shard string, doc_id long, at long, n_tokens long, ids_crc32 long"
    found = stored(manifest.mapInArrow(lambda batches: _read(batches, folder), schema), "token-spans")
    shards = found.groupBy("shard").agg(F.sum("n_tokens").alias("held"), F.min("doc_id").alias("least"), F.max("doc_id").alias("most"))
    before = Window.orderBy("least", "most").rowsBetween(Window.unboundedPreceding, -1)
    bases = shards.select("shard", F.coalesce(F.sum("held").over(before), F.lit(0)).alias("base"))
    return found.join(F.broadcast(bases), "shard").select("doc_id", (F.col("base") + F.col("at")).alias("start"), "n_tokens", "ids_crc32")


def encode_documents(docs: DataFrame, tokenizer: str) -> DataFrame:
    """Write token files of ``docs`` in the shared folder and describe every document from them."""
    folder = run_folder(docs.sparkSession, "token-files")
    return read_token_files(write_token_files(docs, tokenizer, folder), folder)

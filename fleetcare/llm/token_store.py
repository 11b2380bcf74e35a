"""Token files: every document's ids compressed on their own with a shared zstandard dictionary.

A store is a folder of ``<name>.tok`` files, written in ascending doc_id order, and one
``<name>.dict`` file. A token file is a row of zstandard frames, one per document, each the ids
as little-endian unsigned integers of two bytes (four, if the vocabulary needs them). The index,
a Parquet table ``index``, has for each document its file, offset, length and number of ids, and
the dictionary's SHA-256, so that a reader can fetch one short document with one small read.
"""

from __future__ import annotations

import hashlib
import os
import uuid
import zlib
from collections.abc import Callable, Iterable, Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import zstandard
from pyarrow import fs
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from fleetcare.llm.common import whole_text

END = 0
#: Documents whose ids the dictionary is trained on, and its size.
SAMPLE_DOCS, DICT_BYTES = 1000, 64 * 1024
#: Pieces a Python worker remembers before it starts anew, and documents it handles at a time.
KNOWN_PIECES, DOCS = 500_000, 500
_INDEX = "file string, place long, doc_id long, offset long, length long, n_tokens long"


class PieceEncoder:
    """Encodes texts with a byte-level BPE tokenizer, each distinct piece once.

    Such a tokenizer never merges across a space that is followed by a visible character, so a
    text's ids are those of its space-separated pieces in a row. Texts with other white space
    at a piece's start are encoded whole.
    """

    def __init__(self, spec: str) -> None:
        from tokenizers import Tokenizer

        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        self.tokenizer = Tokenizer.from_str(spec)
        vocab = self.tokenizer.get_vocab()
        self.opens = np.zeros(max(vocab.values()) + 1, bool)
        self.opens[[i for t, i in vocab.items() if t.startswith("Ġ")]] = True
        self.width = np.uint16 if len(self.opens) <= 1 << 16 else np.uint32
        self.known: dict[str, bytes | None] = {}
        self.marks = {m: self._whole(m) for m in ",."}

    def _whole(self, text: str) -> bytes:
        return np.array(self.tokenizer.encode(text, add_special_tokens=False).ids, self.width).tobytes()

    def _learn(self, pieces: list[str]) -> dict[str, bytes]:
        """The ids of pieces with a space before each, all encoded as one text and parted at the spaces."""
        wanted = [p for p in pieces if p and not p[0].isspace() and "<|" not in p]
        # a comma or full stop after a letter or digit is never merged with it
        ended = {p for p in wanted if p[-1] in ",." and len(p) > 1 and p[-2].isalnum()}
        words = {p[:-1] if p in ended else p for p in wanted}
        fresh = self._encoded([w for w in words if w not in self.known])
        return fresh | {p: (fresh.get(p[:-1]) or self.known[p[:-1]]) + self.marks[p[-1]] for p in ended}

    def _encoded(self, pieces: list[str]) -> dict[str, bytes]:
        if not pieces:
            return {}
        ids = np.array(self.tokenizer.encode_batch_fast([" " + " ".join(pieces)], add_special_tokens=False)[0].ids, self.width)
        cuts = np.flatnonzero(self.opens[ids])
        if len(cuts) != len(pieces) or cuts[0]:
            return {p: self._whole(" " + p) for p in pieces}
        data, at = ids.tobytes(), [*(cuts * ids.itemsize).tolist(), ids.nbytes]
        return {p: data[i:j] for p, i, j in zip(pieces, at, at[1:])}

    def encode(self, texts: list[str]) -> list[bytes]:
        """The serialised ids of each text."""
        # the first piece has no space before it
        parted = [t.partition(" ") for t in texts]
        lists = pc.split_pattern(pa.array([rest if gap else None for _, gap, rest in parted], pa.large_string()), " ")
        pieces = lists.flatten().dictionary_encode()
        words = pieces.dictionary.to_numpy(zero_copy_only=False).tolist()
        if len(self.known) > KNOWN_PIECES:
            self.known = {}
        fresh = [w for w in words if w not in self.known]
        # None marks pieces that can't be encoded on their own
        self.known |= dict.fromkeys(fresh) | self._learn(fresh)
        ids = pa.array([self.known[w] for w in words], pa.large_binary()).take(pieces.indices)
        ends = np.cumsum([0, *pc.fill_null(pc.list_value_length(lists), 0).to_pylist()])
        odd = np.concatenate([[0], np.cumsum(ids.is_null().to_numpy(zero_copy_only=False))])[ends]
        data = memoryview(ids.buffers()[2] or b"")
        at = np.frombuffer(ids.buffers()[1], np.int64)[ends].tolist() if len(ids) else [0] * len(ends)
        return [self._whole(text) if odd[i] < odd[i + 1] else (self._whole(first) if first else b"") + data[at[i]:at[i + 1]]
                for i, (text, (first, _, _)) in enumerate(zip(texts, parted))]


@lru_cache(maxsize=1)
def piece_encoder(spec: str) -> PieceEncoder:
    """One encoder for all tasks of a Python worker, so that pieces are learnt once for them all."""
    return PieceEncoder(spec)


def _encoded(batches: Iterable[pa.RecordBatch], encoder: PieceEncoder) -> Iterator[tuple[list, list[bytes]]]:
    end = np.array([END], encoder.width).tobytes()
    for b in batches:
        for i in range(0, b.num_rows, DOCS):
            part = b.slice(i, DOCS)
            yield part.column("doc_id").to_pylist(), [x + end for x in encoder.encode(part.column("text").to_pylist())]


def _writer(spec: str, dictionary: bytes, folder: str) -> Callable[[Iterable[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    def write(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, task = piece_encoder(spec), TaskContext.get()
        packer = zstandard.ZstdCompressor(level=3, dict_data=zstandard.ZstdCompressionDict(dictionary))
        store, root = fs.FileSystem.from_uri(folder)
        # each attempt has a file of its own; the index names those of the attempts that count
        name, out, offset, place = f"{task.partitionId():06d}-{task.taskAttemptId()}.tok", None, 0, task.partitionId() << 33
        for ids, docs in _encoded(batches, encoder):
            out = out or store.open_output_stream(f"{root}/{name}")
            frames = [packer.compress(d) for d in docs]
            out.write(b"".join(frames))
            length = np.array([len(f) for f in frames], np.int64)
            yield pa.RecordBatch.from_arrays([
                pa.array([name] * len(ids)), pa.array(place + np.arange(len(ids))), pa.array(ids, pa.int64()),
                pa.array(offset + np.cumsum(length) - length), pa.array(length),
                pa.array([len(d) // np.dtype(encoder.width).itemsize for d in docs], pa.int64())],
                names=["file", "place", "doc_id", "offset", "length", "n_tokens"])
            offset, place = offset + int(length.sum()), place + len(ids)
        if out:
            out.close()
    return write


def write_tokens(docs: DataFrame, tokenizer: str, folder: str) -> None:
    """Encode ``docs`` (doc_id, text; null text: empty) into a new store at the URI ``folder``.

    ``tokenizer`` is the path of a byte-level BPE tokenizer file on the machine that calls. Id 0
    ends each document. Rows go to the files in ascending doc_id order, nulls first.
    """
    with open(tokenizer, encoding="utf-8") as f:
        spec = f.read()
    encoder = piece_encoder(spec)
    texts = docs.select("doc_id", whole_text().alias("text"))
    share = min(1.0, 2 * SAMPLE_DOCS / max(1, docs.count()))
    sample = texts.select(F.substring("text", 1, 20_000)).sample(share, 0).limit(SAMPLE_DOCS).toPandas().iloc[:, 0]
    serial = encoder.encode(sample.tolist())
    dictionary = zstandard.train_dictionary(DICT_BYTES, serial).as_bytes() if sum(map(len, serial)) > 20 * DICT_BYTES else b""
    store, root = fs.FileSystem.from_uri(folder)
    store.create_dir(root)
    digest = hashlib.sha256(dictionary).hexdigest()
    with store.open_output_stream(f"{root}/{digest}.dict") as out:
        out.write(dictionary)
    ordered = texts.repartitionByRange("doc_id").sortWithinPartitions("doc_id")
    ordered.mapInArrow(_writer(spec, dictionary, folder), _INDEX).withColumn("dictionary", F.lit(digest)).withColumn(
        "width", F.lit(np.dtype(encoder.width).itemsize)).write.parquet(f"{folder}/index")


def _reader(folder: str) -> Callable[[Iterable[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    def read(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store, root = fs.FileSystem.from_uri(folder)
        unpack, files = None, {}
        for b in (b.slice(i, DOCS) for b in batches for i in range(0, b.num_rows, DOCS)):
            payload = []
            for file, offset, length, digest, width in zip(*(b.column(c).to_pylist() for c in ("file", "offset", "length", "dictionary", "width"))):
                if unpack is None:
                    with store.open_input_file(f"{root}/{digest}.dict") as f:
                        dictionary = f.read()
                    if hashlib.sha256(dictionary).hexdigest() != digest:
                        raise ValueError(f"the dictionary of {folder} isn't the one its files were written with")
                    unpack = zstandard.ZstdDecompressor(dict_data=zstandard.ZstdCompressionDict(dictionary))
                if file not in files:
                    for f in files.values():
                        f.close()
                    files = {file: store.open_input_file(f"{root}/{file}")}
                frame = files[file].read_at(length, offset)
                payload.append(np.frombuffer(unpack.decompress(frame), f"<u{width}").astype("<u4").tobytes())
            yield pa.RecordBatch.from_arrays([b.column("place"), b.column("doc_id"), pa.array(payload, pa.binary())],
                                             names=["place", "doc_id", "ids"])
        for f in files.values():
            f.close()
    return read


def read_tokens(spark: SparkSession, folder: str) -> DataFrame:
    """The documents of a store: place (ascending in file order), doc_id, ids (little-endian unsigned 32-bit)."""
    index = spark.read.parquet(f"{folder}/index")
    return index.mapInArrow(_reader(folder), "place long, doc_id long, ids binary")


def _digests(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for b in batches:
        ids = b.column("ids").to_pylist()
        yield pa.RecordBatch.from_arrays([
            b.column("place"), b.column("doc_id"), pa.array([len(x) // 4 for x in ids], pa.int64()),
            pa.array([zlib.crc32(x) for x in ids], pa.int64())], names=["place", "doc_id", "n_tokens", "ids_crc32"])


def token_digests(spark: SparkSession, folder: str) -> DataFrame:
    """Per document of a store, from its files: doc_id, start (ids before it), n_tokens, ids_crc32."""
    index, read = spark.read.parquet(f"{folder}/index"), _reader(folder)
    docs = index.mapInArrow(lambda batches: _digests(read(batches)), "place long, doc_id long, n_tokens long, ids_crc32 long")
    docs = docs.withColumn("part", F.shiftright("place", 33))
    sums = index.groupBy(F.shiftright("place", 33).alias("part")).agg(F.sum("n_tokens").alias("n"))
    before = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    shifts = sums.select("part", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("shift"))
    inside = Window.partitionBy("part").orderBy("place")
    return docs.withColumn("inside", F.sum("n_tokens").over(inside) - F.col("n_tokens")).join(shifts, "part").select(
        "doc_id", (F.col("shift") + F.col("inside")).alias("start"), "n_tokens", "ids_crc32")


def new_store(base: str) -> str:
    """The URI of a folder that doesn't exist yet, under ``base`` (a path or URI)."""
    return f"{base if '://' in base or base.startswith('file:') else f'file://{os.path.abspath(base)}'}/{uuid.uuid4().hex}"

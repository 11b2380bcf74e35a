"""Encoding and decoding with a BPE tokenizer that works word by word and drops white space.

Words that the corpus repeats are compiled, with their ids, into a transducer that all Python
workers of a machine map into memory. Other words are merged as the tokenizer merges them, and a
worker remembers them for a while. Here a word is what stands between white space, less a comma or
full stop after a letter: the tokenizer may part it further, but never joins two. Words are told
apart by 64-bit hashes; those too long for that are merged each time.
"""

from __future__ import annotations

import hashlib
import os
from collections.abc import Callable, Iterable, Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyarrow import fs
from pyspark import SparkFiles
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleetcare.llm.common import stored, whole_text
from fleetcare.llm.text import LOWER, NOT_SPACE, Block, Powers, blocks, cut_out, mixed, running_sums, span_hashes
from fleetcare.llm.token_store import new_store
from fleetcare.llm.transducer import Transducer, compile_words
from fleetcare.session import work_dir

#: Most frequent words that the transducer holds, the longest of them in bytes, and how often a
#: word must stand in one part of the corpus to be counted there.
LEXICON_WORDS, LEXICON_BYTES, LEAST = 100_000, 40, 3
#: Bytes of text that are handled at a time (a longer text is a part of its own), and further words a worker remembers.
PART_BYTES, KNOWN_WORDS = 4_000_000, 1_000_000
#: Bytes of a word from which on its hash isn't trusted.
LONG = 256
#: Stands between words that are merged together.
GAP = "~"

_LETTER = np.zeros(256, bool)
_LETTER[[*range(65, 91), *range(97, 123)]] = True


class WordMerger:
    """The ids of words as the tokenizers library merges them."""

    def __init__(self, spec: str) -> None:
        from tokenizers import Tokenizer

        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        self.tokenizer = Tokenizer.from_str(spec)
        self.tokenizer.no_truncation()
        self.tokenizer.no_padding()
        #: Special tokens written out in a text, which count as those tokens.
        self.marks = [t.content for t in self.tokenizer.get_added_tokens_decoder().values()]
        self.gap = self.ids(GAP)
        if len(self.gap) != 1 or self.ids(f"a {GAP}b.") != [x for w in ("a", GAP, "b", ".") for x in self.ids(w)]:
            raise ValueError("this tokenizer doesn't encode words on their own")

    def ids(self, text: str) -> list[int]:
        return self.tokenizer.encode(text, add_special_tokens=False).ids

    def merge(self, words: list[str]) -> list[np.ndarray]:
        """The ids of each word. Words are encoded together, but for those that hold a mark or the gap."""
        odd = [GAP in w or any(m in w for m in self.marks) for w in words]
        even = f" {GAP} ".join([w for w, o in zip(words, odd) if not o] + [""])
        ids = np.array(self.tokenizer.encode_batch_fast([even], add_special_tokens=False)[0].ids, np.int32)
        cuts = np.flatnonzero(ids == self.gap[0])
        parts = iter(np.split(ids, cuts))
        first = next(parts)
        spans = iter([first, *(p[1:] for p in parts)])
        return [np.array(self.ids(w), np.int32) if o else next(spans) for w, o in zip(words, odd)]


def word_spans(block: Block, marks: list[str], powers: Powers) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """The block's bytes, and starts, ends and hashes of its words.

    A-Z are lower-cased first, which leaves more words equal: not where a combining mark might
    follow, which could join with one case only, and not if a special token's text might arise.
    """
    data, n = block.data, len(block.data)
    low = data.copy()
    alone = np.flatnonzero(data[1:] < 128) if n else np.zeros(0, int)
    low[alone] = LOWER[data[alone]]
    if any(m.encode() in low.tobytes() for m in marks):
        low = data
    inside, cut = NOT_SPACE[low], np.zeros(n + 1, bool)
    cut[1:n] = _LETTER[low[:-1]] & ((low[1:] == 44) | (low[1:] == 46))
    cut[block.starts] = True
    before, after = np.zeros(n, bool), np.zeros(n, bool)
    before[1:], after[:-1] = inside[:-1], inside[1:]
    starts = np.flatnonzero(inside & (~before | cut[:n]))
    ends = np.flatnonzero(inside & (~after | cut[1:])) + 1
    hashes = span_hashes(running_sums(low, powers), starts, ends, powers)
    long = np.flatnonzero(ends - starts > LONG)
    hashes[long] = mixed(hashes[long] + long.astype(np.uint64))
    return low, starts, ends, hashes


class Encoder:
    """Encodes blocks of documents; kept by a Python worker from task to task."""

    def __init__(self, spec: str, lexicon: str) -> None:
        self.merger, self.lexicon, self.powers = WordMerger(spec), Transducer(SparkFiles.get(lexicon)), Powers()
        self._forget()

    def _forget(self) -> None:
        self.known, self.at, self.pool = np.zeros(0, np.uint64), np.zeros((0, 2), np.int64), np.zeros(0, np.int32)

    def _places(self, hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        i = np.searchsorted(self.known, hashes)
        known = np.zeros(len(hashes), bool)
        if len(self.known):
            known = self.known[np.minimum(i, len(self.known) - 1)] == hashes
        return i, known

    def _remember(self, hashes: np.ndarray, words: list[str]) -> None:
        """Merge words that aren't remembered yet; ``hashes`` ascend."""
        ids = self.merger.merge(words)
        length = np.array([len(x) for x in ids], np.int64)
        at = np.stack([len(self.pool) + np.cumsum(length) - length, length], 1)
        i = np.searchsorted(self.known, hashes)
        self.known, self.at = np.insert(self.known, i, hashes), np.insert(self.at, i, at, 0)
        self.pool = np.concatenate([self.pool, *ids])

    def encode(self, block: Block) -> tuple[np.ndarray, np.ndarray]:
        """All ids of the block, and where each document's begin and end among them."""
        data, starts, ends, hashes = word_spans(block, self.merger.marks, self.powers)
        distinct, first, word = np.unique(hashes, return_index=True, return_inverse=True)
        place = self.lexicon.find(data, starts[first], ends[first])
        other = np.flatnonzero(place < 0)
        new = other[~self._places(distinct[other])[1]]
        if len(self.known) > KNOWN_WORDS and len(new):
            self._forget()
            new = other
        if len(new):
            self._remember(distinct[new], cut_out(data, starts[first[new]], ends[first[new]]).to_pylist())
        # where each distinct word's ids lie: in the lexicon's outputs, or behind them
        outputs, bounds = self.lexicon.outputs, self.lexicon.starts
        at = np.stack([bounds[place], bounds[np.maximum(place, 0) + (place >= 0)] - bounds[place]], 1) if len(bounds) > 1 else np.zeros((len(place), 2), np.int64)
        at[other] = self.at[self._places(distinct[other])[0]] + [len(outputs), 0]
        length = at[word, 1]
        over = np.concatenate([[0], np.cumsum(length)])
        ids = np.concatenate([outputs, self.pool])[np.arange(over[-1]) + np.repeat(at[word, 0] - over[:-1], length)]
        return ids, over[np.searchsorted(starts, np.append(block.starts, len(data)))]


@lru_cache(maxsize=1)
def encoder(spec: str, lexicon: str) -> Encoder:
    return Encoder(spec, lexicon)


def frequent_words(docs: DataFrame, spec: str) -> list[str]:
    """The most frequent words of all documents. Each part of the corpus names those it holds :data:`LEAST` times."""
    def count(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        marks, powers = WordMerger(spec).marks, Powers()
        for block in blocks(batches, lower=False, size=PART_BYTES):
            data, starts, ends, hashes = word_spans(block, marks, powers)
            _, first, n = np.unique(hashes, return_index=True, return_counts=True)
            often = (n >= LEAST) & (ends[first] - starts[first] <= LEXICON_BYTES)
            first = first[often]
            yield pa.RecordBatch.from_arrays([cut_out(data, starts[first], ends[first]).cast(pa.string()), pa.array(n[often])], names=["word", "n"])
    words = docs.select(whole_text().alias("text")).mapInArrow(count, "word string, n long").groupBy("word").agg(F.sum("n").alias("n"))
    # steps of frequency (sixteen to a doubling) tell from where on few enough words are left, so that only those are sent
    words = stored(words.withColumn("step", F.floor(F.log2("n") * 16)))
    left, least = LEXICON_WORDS, None
    for r in sorted(words.groupBy("step").count().collect(), reverse=True):
        left -= r["count"]
        if left < 0:
            break
        least = r.step
    return [] if least is None else [r.word for r in words.filter(F.col("step") >= least).select("word").collect()]


def share_lexicon(docs: DataFrame, spec: str) -> str:
    """Compile the frequent words and send the transducer's file to all executors, also later ones; returns its name."""
    spark, words = docs.sparkSession, frequent_words(docs, spec)
    uri = new_store(work_dir(spark, "lexicons"))
    store, root = fs.FileSystem.from_uri(uri)
    store.create_dir(root)
    name = f"{root.rsplit('/', 1)[-1]}.lexicon"
    with store.open_output_stream(f"{root}/{name}") as out:
        out.write(compile_words([w.encode() for w in words], WordMerger(spec).merge(words)))
    spark.sparkContext.addFile(f"{uri}/{name}")
    return name


class Decoder:
    """Texts of ids, as the tokenizer's own ``decode`` with special tokens kept."""

    def __init__(self, spec: str) -> None:
        self.tokenizer = WordMerger(spec).tokenizer
        names = {i: t for t, i in self.tokenizer.get_vocab(with_added_tokens=True).items()}
        self.names = pa.array([f"{names[i]} " if i in names else "" for i in range(max(names) + 1)], pa.large_binary())

    def decode(self, ids: np.ndarray, bounds: np.ndarray) -> list[bytes]:
        if self.tokenizer.decoder is not None:
            texts = self.tokenizer.decode_batch([ids[i:j].tolist() for i, j in zip(bounds, bounds[1:])], skip_special_tokens=False)
            return [t.encode() for t in texts]
        return joined(self.names, ids, bounds)


def joined(names: pa.Array, ids: np.ndarray, bounds: np.ndarray) -> list[bytes]:
    """For each stretch of ids their names in a row, without the last byte."""
    got = names.take(pa.array(ids))
    at = np.frombuffer(got.buffers()[1], np.int64)[bounds] if len(ids) else bounds
    data = memoryview(got.buffers()[2] or b"")
    return [bytes(data[i:max(i, j - 1)]) for i, j in zip(at.tolist(), at[1:].tolist())]


def _source(tokenizer: str) -> str:
    with open(tokenizer, encoding="utf-8") as f:
        return f.read()


def _encoded(docs: DataFrame, tokenizer: str, each: Callable, schema: str) -> DataFrame:
    """Encode ``docs`` and make rows of ``each`` (doc_ids, ids, bounds)."""
    spec, texts = _source(tokenizer), docs.select("doc_id", whole_text().alias("text"))
    lexicon = share_lexicon(docs, spec)

    def rows(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in blocks(batches, lower=False, size=PART_BYTES):
            ids, bounds = encoder(spec, lexicon).encode(block)
            yield each(block.rows().column("doc_id"), ids, bounds)
    return texts.mapInArrow(rows, schema)


def encode(docs: DataFrame, tokenizer: str) -> DataFrame:
    """doc_id and ids (array<int>) of every document's whole text; a null text is empty, other columns are ignored.

    ``tokenizer`` is the path of a tokenizers file on the machine that calls. Special tokens that
    a text spells out count as such, none are added, and the file's truncation and padding are off.
    """
    return _encoded(docs, tokenizer, lambda doc_id, ids, bounds: pa.RecordBatch.from_arrays(
        [doc_id, pa.ListArray.from_arrays(pa.array(bounds, pa.int32()), pa.array(ids))], names=["doc_id", "ids"]), "doc_id long, ids array<int>")


def decode(encoded: DataFrame, tokenizer: str) -> DataFrame:
    """doc_id and text of documents given as ids."""
    spec = _source(tokenizer)

    def texts(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        decoder = Decoder(spec)
        for b in batches:
            lists = b.column("ids")
            bounds = np.cumsum([0, *lists.value_lengths().fill_null(0).to_pylist()])
            out = decoder.decode(lists.flatten().to_numpy(), bounds)
            yield pa.RecordBatch.from_arrays([b.column("doc_id"), pa.array([t.decode() for t in out], pa.string())], names=["doc_id", "text"])
    return encoded.select("doc_id", "ids").mapInArrow(texts, "doc_id long, text string")


def round_trip_digests(docs: DataFrame, tokenizer: str) -> DataFrame:
    """doc_id, n_tokens, ids_sha256 (of the ids in decimal with spaces between) and decoded_sha256 (of the text decoded from them)."""
    spec = _source(tokenizer)

    def digests(doc_id: pa.Array, ids: np.ndarray, bounds: np.ndarray) -> pa.RecordBatch:
        decoder, numbers = _decoder(spec)
        sha = lambda texts: pa.array([hashlib.sha256(t).hexdigest() for t in texts])
        return pa.RecordBatch.from_arrays([doc_id, pa.array(np.diff(bounds)), sha(joined(numbers, ids, bounds)), sha(decoder.decode(ids, bounds))],
                                          names=["doc_id", "n_tokens", "ids_sha256", "decoded_sha256"])
    return _encoded(docs, tokenizer, digests, "doc_id long, n_tokens long, ids_sha256 string, decoded_sha256 string")


@lru_cache(maxsize=1)
def _decoder(spec: str) -> tuple[Decoder, pa.Array]:
    decoder = Decoder(spec)
    return decoder, pa.array([f"{i} " for i in range(len(decoder.names))], pa.large_binary())

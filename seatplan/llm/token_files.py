"""Token ids in files that give any token without decoding those around it.

A file holds the tokens of successive documents as directly addressable codes.
Each id is cut into chunks of eight bits. The first level has the lowest chunk
of every id, the next one the second chunk of those ids that have more, and so
on. A bitmap beside each level marks the ids that go on; counting its ones up to
a place gives the place in the next level. A directory of such counts, one for
every 512 bits, keeps that to a few machine words.

Layout, all numbers little-endian and of 64 bits unless said otherwise::

    "TOKENS1\n", part, piece, documents, documents without key, tokens, levels
    keys of the documents, then the end of each document in tokens
    for each level: chunks; the chunks (8 bits each, padded to 8 bytes);
                    the bitmap; ones before every 512 bits of it
"""

from __future__ import annotations

import os
from array import array
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from seatplan.llm.rows import materialize
from seatplan.llm.words import parts, split_words
from seatplan.operators.common import lookup

MAGIC = b"TOKENS1\n"
HEADER = 6
# A file is closed once it has this many tokens: about 10 MB. A document is never cut.
FILE_TOKENS = 1 << 22
BLOCK = 512
# A worker remembers the ids of up to twice as many words.
RECENT_WORDS = 400_000
WORDS_AT_ONCE = 10_000
# Bytes of text that are encoded at a time.
PART_BYTES = 12_000_000


def _words_of(bits: np.ndarray) -> np.ndarray:
    """Booleans packed to 64-bit words, the first one lowest."""
    packed = np.packbits(bits, bitorder="little")
    return np.pad(packed, (0, -len(packed) % 8)).view("<u8")


def encode_file(keys: np.ndarray, ends: np.ndarray, ids: np.ndarray, part: int = 0, piece: int = 0, without_key: int = 0) -> bytes:
    """The bytes of a file. ``ends`` has the end of each document in ``ids``, which are below 2**32."""
    levels, rest = [], np.asarray(ids, np.uint32)
    while len(rest) or not levels:
        more = rest > 255
        bitmap = _words_of(more)
        ones = np.concatenate([[0], np.cumsum(np.bitwise_count(bitmap), dtype="<u8")])[: -1 : BLOCK // 64]
        chunks = (rest & 255).astype(np.uint8)
        levels += [np.array([len(chunks)], "<u8"), np.pad(chunks, (0, -len(chunks) % 8)), bitmap, ones.astype("<u8")]
        rest = rest[more] >> 8
    header = np.array([part, piece, len(keys), without_key, len(ids), len(levels) // 4], "<u8")
    return b"".join([MAGIC, *(x.tobytes() for x in (header, np.asarray(keys, "<i8"), np.asarray(ends, "<u8"), *levels))])


class TokenFile:
    """Tokens of a file. ``buffer`` is its content or a memory map of it; only what is asked for is read."""

    def __init__(self, buffer) -> None:
        if bytes(buffer[: len(MAGIC)]) != MAGIC:
            raise ValueError("not a token file")
        self._buffer, self._at = buffer, len(MAGIC)
        self.part, self.piece, documents, self.without_key, self.tokens, levels = map(int, self._take(HEADER, "<u8"))
        self.keys, self.ends = self._take(documents, "<i8"), self._take(documents, "<u8")
        self._levels = []
        for _ in range(levels):
            size = int(self._take(1, "<u8")[0])
            chunks, words = self._take(-(-size // 8) * 8, np.uint8), -(-size // 64)
            self._levels.append((chunks, self._take(words, "<u8"), self._take(-(-words // (BLOCK // 64)), "<u8")))

    def _take(self, count: int, kind) -> np.ndarray:
        found = np.frombuffer(self._buffer, kind, count, self._at)
        self._at += found.nbytes
        return found

    def _ones_before(self, level: int, place: int) -> int:
        """How many of the first ``place`` ids of a level go on to the next."""
        _, bitmap, ones = self._levels[level]
        word, bit = divmod(place, 64)
        block = min(place // BLOCK, len(ones) - 1)
        if block < 0:
            return 0
        count = int(ones[block]) + int(np.bitwise_count(bitmap[block * BLOCK // 64 : word]).sum())
        return count + (int(bitmap[word]) & ((1 << bit) - 1)).bit_count() if bit else count

    def token(self, place: int) -> int:
        """The id at ``place``, from one chunk and one count a level."""
        if not 0 <= place < self.tokens:
            raise IndexError(place)
        value, level = 0, 0
        while True:
            chunks, bitmap, _ = self._levels[level]
            value |= int(chunks[place]) << 8 * level
            if not int(bitmap[place // 64]) >> place % 64 & 1:
                return value
            place, level = self._ones_before(level, place), level + 1

    def range(self, start: int, stop: int) -> np.ndarray:
        """The ids from ``start`` up to ``stop``."""
        start, stop = max(0, start), min(stop, self.tokens)
        ids = np.zeros(max(0, stop - start), "<u4")
        places = np.arange(len(ids))
        for level, (chunks, bitmap, _) in enumerate(self._levels):
            if not len(places):
                break
            ids[places] |= chunks[start:stop].astype("<u4") << np.uint32(8 * level)
            first = start // 64
            bits = np.unpackbits(bitmap[first : -(-stop // 64)].view(np.uint8), bitorder="little")[start - first * 64 :]
            places = places[bits[: len(places)].astype(bool)]
            start = self._ones_before(level, start)
            stop = start + len(places)
        return ids

    def document(self, number: int) -> np.ndarray:
        """The ids of a document, by its place in the file."""
        return self.range(int(self.ends[number - 1]) if number else 0, int(self.ends[number]))


class _WordEncoder:
    """Ids of words. The words of late are remembered, as most come again and again."""

    def __init__(self, tokenizer_json: str) -> None:
        from tokenizers import Tokenizer

        self._tokenizer = Tokenizer.from_str(tokenizer_json)
        self._recent: dict[str, bytes] = {}
        self._older: dict[str, bytes] = {}

    def encode(self, words: list[str]) -> list[bytes]:
        """The ids of each word, as unsigned numbers of 32 bits."""
        if len(self._recent) > RECENT_WORDS:
            self._recent, self._older = {}, self._recent
        recent, older, new = self._recent, self._older, []
        for word in words:
            if word not in recent:
                if word in older:
                    recent[word] = older[word]
                else:
                    new.append(word)
        # The tokenizer's results take much room, so only some words are encoded at once.
        for start in range(0, len(new), WORDS_AT_ONCE):
            some = new[start : start + WORDS_AT_ONCE]
            for word, encoded in zip(some, self._tokenizer.encode_batch_fast(some, add_special_tokens=False)):
                recent[word] = array("I", encoded.ids).tobytes()
        return [recent[word] for word in words]


@lru_cache(maxsize=1)
def _word_encoder(tokenizer_json: str) -> _WordEncoder:
    """Kept by the worker process from task to task."""
    return _WordEncoder(tokenizer_json)


def _tokenize(texts: pa.Array, encoder: _WordEncoder, end_id: int) -> tuple[np.ndarray, np.ndarray]:
    """Ids of all texts, each closed by ``end_id``, and where each text ends.

    The tokenizer drops white space and no token spans it, so every distinct
    word is encoded once.
    """
    words = split_words(texts)
    encoded = [*encoder.encode(words.distinct.to_pylist()), array("I", [end_id]).tobytes()]
    flat = np.frombuffer(b"".join(encoded), np.uint32)
    sizes = np.fromiter(map(len, encoded), np.int64, len(encoded)) // 4
    first = np.cumsum(sizes) - sizes
    codes = np.insert(words.codes, words.starts[1:], len(encoded) - 1)
    ends = np.cumsum(sizes[codes])
    ids = np.empty(ends[-1] if len(ends) else 0, np.uint32)
    for start in range(0, len(codes), 20 * WORDS_AT_ONCE):
        some = codes[start : start + 20 * WORDS_AT_ONCE]
        size, before = sizes[some], ends[start] - sizes[codes[start]]
        place = np.arange(size.sum())
        ids[before : before + len(place)] = flat[np.repeat(first[some] - (np.cumsum(size) - size), size) + place]
    return ids, ends[words.starts[1:] + np.arange(len(texts))]


def _encode(tokenizer_json: str, end_id: int, file_tokens: int):
    """Function for ``mapInArrow``: the content of one file a row, of rows in the order of their keys."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        os.environ["TOKENIZERS_PARALLELISM"] = "false"  # a task has one core
        encoder = _word_encoder(tokenizer_json)
        part, piece = TaskContext.get().partitionId(), 0
        keys, ends, ids, tokens, without = [], [], [], 0, 0

        def close() -> pa.RecordBatch:
            content = encode_file(np.concatenate(keys), np.concatenate(ends), np.concatenate(ids), part, piece, without)
            return pa.RecordBatch.from_arrays([pa.array([content], pa.binary())], ["content"])

        for batch in batches:
            start = 0
            for texts in parts(batch["text"], PART_BYTES):
                of_part = batch["key"].slice(start, len(texts))
                start += len(texts)
                found, stops = _tokenize(texts, encoder, end_id)
                keys.append(of_part.fill_null(0).to_numpy())
                without += of_part.null_count
                ends.append(stops + tokens)
                ids.append(found)
                tokens += len(found)
                if tokens >= file_tokens:
                    yield close()
                    piece += 1
                    keys, ends, ids, tokens, without = [], [], [], 0, 0
        if keys:
            yield close()

    return run


def write_token_files(
    docs: DataFrame, path: str, tokenizer_file: str, end_id: int, key: str = "doc_id", text: str = "text", file_tokens: int = FILE_TOKENS
) -> None:
    """Write the token ids of all texts to a new folder of token files, in the order of ``key``, an integer.

    ``tokenizer_file`` is a ``tokenizers`` JSON file whose tokens don't span
    white space. Each text ends with ``end_id``; a NULL or empty one has
    nothing else. Rows without a key come first, rows with the same key stand
    together, in the order of their texts. An empty table gives an empty folder.
    """
    with open(tokenizer_file, encoding="utf-8") as file:
        tokenizer = file.read()
    spark = docs.sparkSession
    rows = docs.select(docs[key].cast("long").alias("key"), F.coalesce(docs[text], F.lit("")).alias("text"))
    # The hash keeps one key that many rows share from ending up in one task.
    order = [F.asc_nulls_first("key"), F.xxhash64("text"), F.col("text")]
    tasks = int(spark.conf.get("spark.sql.shuffle.partitions"))
    sorted_rows = rows.repartitionByRange(tasks, *order[:2]).sortWithinPartitions(*order)
    files = sorted_rows.mapInArrow(_encode(tokenizer, end_id, file_tokens), "content binary")
    # The text writer puts the bytes of a string out as they are; one row a file leaves one line end after each.
    files.select(F.col("content").cast("string")).write.option("maxRecordsPerFile", 1).text(path, lineSep="\n", compression="none")


def _sizes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        files = [TokenFile(x.as_buffer()) for x in batch["content"]]
        columns = [[f.part for f in files], [f.piece for f in files], [f.tokens for f in files]]
        yield pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in columns], ["part", "piece", "tokens"])


def _documents(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for content in batch["content"]:
            file = TokenFile(content.as_buffer())
            starts = np.concatenate([[0], file.ends[:-1]]).astype(np.int64)
            step = 1000
            for i in range(0, len(file.keys), step):
                some = range(i, min(i + step, len(file.keys)))
                keys = pa.array(file.keys[some.start : some.stop], pa.int64(), mask=np.arange(some.start, some.stop) < file.without_key)
                ids = pa.array([file.document(j).tobytes() for j in some], pa.binary())
                at = [pa.array(np.full(len(some), x)) for x in (file.part, file.piece)]
                yield pa.RecordBatch.from_arrays([keys, pa.array(starts[some.start : some.stop]), ids, *at], ["key", "start", "ids", "part", "piece"])


def read_token_files(spark: SparkSession, path: str, key: str = "doc_id") -> DataFrame:
    """The documents of a folder of token files: ``key``, ``start`` and ``ids``.

    ``start`` counts the tokens of all documents before, ``ids`` has unsigned
    little-endian numbers of 32 bits.
    """
    files = spark.read.format("binaryFile").load(path).where("length > 0").select("content")
    sizes = materialize(files.mapInArrow(_sizes, "part long, piece long, tokens long"))
    # Few rows: one for each writing task, then one for each file of a task.
    before = lambda window: F.coalesce(F.sum("tokens").over(window.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    of_parts = sizes.groupBy("part").agg(F.sum("tokens").alias("tokens")).select("part", before(Window.orderBy("part")).alias("_part_start"))
    starts = sizes.join(of_parts, "part").select("part", "piece", (F.col("_part_start") + before(Window.partitionBy("part").orderBy("piece"))).alias("_before"))
    documents = files.mapInArrow(_documents, "key long, start long, ids binary, part long, piece long")
    return documents.join(lookup(starts, bounded_by=sizes), ["part", "piece"]).select(
        F.col("key").alias(key), (F.col("start") + F.col("_before")).alias("start"), "ids"
    )

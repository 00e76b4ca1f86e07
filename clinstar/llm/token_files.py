"""Token ids in binary files that open one document at a time.

Every document is encoded, its ids are written as little-endian unsigned
32-bit integers and compressed on their own with Zstandard.  Short documents
compress badly alone, so all share a dictionary trained on the serialized
ids of a sample.  A file holds, in ascending document order:

    magic (8 bytes), SHA-256 of the dictionary (32 bytes)
    one Zstandard frame per document
    index: int64 document ids, uint8 null flags, uint64 frame ends, uint32 token counts
    uint64 position of the index, uint64 number of documents, magic (8 bytes)

so that one document costs one read of the index and one of its frame.  The
dictionary lies beside the files under its hash.
"""

from __future__ import annotations

import hashlib
import os
import re
import struct
import unicodedata
import zlib
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pandas as pd
import zstandard
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from clinstar.llm import files
from clinstar.session import scratch_path
from clinstar.sources.scratch import stored

MAGIC = b"TOKENS01"
END_ID = 2
#: Documents whose ids train the dictionary, and the characters used of them at most.
DICTIONARY_DOCUMENTS = 2_000
DICTIONARY_CHARACTERS = 4_000_000
DICTIONARY_BYTES = 64 << 10
_CACHED_WORDS = 900_000
#: Letters whose lower case depends on their place, or on who is asked.
_OWN_CASE = "\u03a3\u0130"
#: Separators that str.split() takes for white space, unlike Unicode and tokenizers.
_NO_SPACE = "\x1c\x1d\x1e\x1f"
#: Marks that stay apart from the letters before them.
_MARKS = "!#$%&()*+,-./:;<=>?"
_WORD = re.compile("(?:[^\\s]|[\x1c-\x1f])+")
_WRITE_BYTES = 4 << 20
_READ_BYTES = 4 << 20


def _has_any(text: str, letters: str) -> bool:
    return any(letter in text for letter in letters)


class WordEncoder:
    """Ids of whole texts from a tokenizer that drops white space.

    Such a tokenizer never joins two words, nor letters with the marks behind
    them, so the ids of a text are those of its words and marks in turn.
    They recur; each is encoded once and then looked up.
    """

    def __init__(self, tokenizer_file: str):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"  # Spark has a task for every core
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_file(tokenizer_file)
        self.known: dict[str, bytes] = {}
        normalizer = self.tokenizer.normalizer
        self.lower = normalizer is not None and normalizer.normalize_str("Aa") == "aa"
        #: Found in a text before its case changes, so only as they are written.
        self.special = [token.content.lower()
                        for token in self.tokenizer.get_added_tokens_decoder().values()]
        suffix = getattr(self.tokenizer.model, "end_of_word_suffix", None)
        vocabulary = self.tokenizer.get_vocab()
        #: By id, whether it ends a word; never where the vocabulary doesn't tell.
        self.ends_word = np.zeros(max(vocabulary.values()) + 1, dtype=bool)
        if suffix:
            self.ends_word[[i for token, i in vocabulary.items() if token.endswith(suffix)]] = True

    def _add(self, words: set[str]) -> None:
        """Encode unknown ``words``; marks behind letters are looked up by themselves."""
        marked, plain = [], set()
        for word in words:
            letters = word.rstrip(_MARKS)
            # The lower case of a capital I with a dot ends in a mark, which belongs with those behind it.
            if letters != word and letters.isalpha() and letters.lower().isalpha():
                marked.append((word, letters, word[len(letters):]))
                plain.update(marked[-1][1:])
            else:
                plain.add(word)
        new = plain.difference(self.known)
        letters = [word for word in new if word.isalpha()]
        if self._add_together(letters):
            new.difference_update(letters)
        self._add_apart(list(new))
        for word, letters, marks in marked:
            self.known[word] = self.known[letters] + self.known[marks]

    def _add_together(self, words: list[str]) -> bool:
        """Encode words of letters as one text, if its ids can be told apart by word."""
        found, = self.tokenizer.encode_batch_fast([" ".join(words)], add_special_tokens=False)
        ids = np.array(found.ids, dtype="<u4")
        ends = (4 * (np.flatnonzero(self.ends_word[ids]) + 1)).tolist()
        if len(ends) != len(words):
            return False
        raw = ids.tobytes()
        self.known.update(zip(words, map(raw.__getitem__, map(slice, [0, *ends], ends))))
        return True

    def _add_apart(self, words: list[str]) -> None:
        found = self.tokenizer.encode_batch_fast(words, add_special_tokens=False)
        for word, ids in zip(words, (x.ids for x in found)):
            self.known[word] = struct.pack(f"<{len(ids)}I", *ids)

    def _lowered(self, text: str) -> str:
        """``text`` in lower case where that leaves its ids as they are, else unchanged.

        The tokenizer looks for special tokens and composes letters with their
        marks before it changes the case.
        """
        if not self.lower or _has_any(text, _OWN_CASE):
            return text
        lowered = text.lower()
        if any(token in lowered for token in self.special):
            return text
        if text.isascii() or (unicodedata.is_normalized("NFC", text)
                              and unicodedata.is_normalized("NFC", lowered)):
            return lowered
        return text

    def encode(self, texts: list[str]) -> Iterator[bytes]:
        """Serialized ids of each text, without special tokens."""
        for text in texts:
            text = self._lowered(text)
            words = _WORD.findall(text) if _has_any(text, _NO_SPACE) else text.split()
            new = set(words).difference(self.known)
            if new:
                if len(self.known) > _CACHED_WORDS:
                    self.known.clear()
                    new = set(words)
                self._add(new)
            yield b"".join(map(self.known.__getitem__, words))


@lru_cache(maxsize=1)
def _encoder(tokenizer_file: str) -> WordEncoder:
    """One encoder for each worker process, kept from task to task."""
    return WordEncoder(tokenizer_file)


def _dictionary(docs: DataFrame, tokenizer_file: str, end_id: int) -> bytes:
    """A dictionary from a sample of documents spread over the whole table; may be empty."""
    count = docs.count()
    spread = F.pmod(F.xxhash64("id"), F.lit(max(1, count // DICTIONARY_DOCUMENTS))) == 0
    short = F.substring("text", 1, DICTIONARY_CHARACTERS // DICTIONARY_DOCUMENTS)
    sample = docs.where(spread).select(short.alias("text")).limit(2 * DICTIONARY_DOCUMENTS)
    end = np.array([end_id], dtype="<u4").tobytes()

    def encode(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            ids = _encoder(tokenizer_file).encode(batch["text"].tolist())
            yield pd.DataFrame({"ids": [x + end for x in ids]})

    samples = [bytes(row[0]) for row in sample.mapInPandas(encode, "ids binary").collect()]
    try:
        return zstandard.train_dictionary(DICTIONARY_BYTES, samples).as_bytes()
    except zstandard.ZstdError:  # too few or too uniform samples to train on
        return b"".join(samples)[:DICTIONARY_BYTES]


def _compression(dictionary: bytes) -> dict:
    return {"dict_data": zstandard.ZstdCompressionDict(dictionary)} if dictionary else {}


def write_token_files(docs: DataFrame, tokenizer_file: str, folder: str | None = None,
                      end_id: int = END_ID, id_column: str = "doc_id",
                      text_column: str = "text") -> DataFrame:
    """Encode ``docs`` into files below ``folder``, in ascending order of LONG ``id_column``.

    Returns one row per file: ``path``, ``part`` (its place in the order),
    ``documents``, ``tokens`` and ``start`` (tokens in all files before it).
    Every document ends with ``end_id``; a null text counts as empty.  Null
    ids come first, rows that repeat an id follow each other.  The tokenizer
    must be one that drops white space, and its file readable on every
    executor.  ``folder`` must be reachable from all executors and defaults
    to a new one below the shared work folder.
    """
    folder = folder or scratch_path(docs.sparkSession, "token-files")
    docs = docs.select(F.col(id_column).alias("id"),
                       F.coalesce(F.col(text_column), F.lit("")).alias("text"))
    dictionary = _dictionary(docs, tokenizer_file, end_id)
    digest = hashlib.sha256(dictionary).digest()
    with files.create(f"{folder}/{digest.hex()}.dictionary") as out:
        out.write(dictionary)
    end = np.array([end_id], dtype="<u4").tobytes()

    def write(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        encoder = _encoder(tokenizer_file)
        compressor = zstandard.ZstdCompressor(level=3, **_compression(dictionary))
        ids, ends, counts, out, position, waiting = [], [], [], None, 40, bytearray()
        for batch in batches:
            for doc_id, encoded in zip(batch["id"], encoder.encode(batch["text"].tolist())):
                if out is None:
                    path = files.new_file(folder, ".tokens")
                    out = files.create(path)
                    out.write(MAGIC + digest)
                frame = compressor.compress(encoded + end)
                waiting += frame
                position += len(frame)
                ids.append(None if pd.isna(doc_id) else int(doc_id))
                ends.append(position)
                counts.append(len(encoded) // 4 + 1)
                if len(waiting) >= _WRITE_BYTES:
                    out.write(bytes(waiting))
                    waiting.clear()
        if out is not None:
            index = (np.array([x or 0 for x in ids], dtype="<i8").tobytes()
                     + np.array([x is None for x in ids], dtype="u1").tobytes()
                     + np.array(ends, dtype="<u8").tobytes()
                     + np.array(counts, dtype="<u4").tobytes())
            out.write(bytes(waiting) + index
                      + np.array([position, len(ids)], dtype="<u8").tobytes() + MAGIC)
            out.close()
            part = int(path.rpartition("/")[2].split("-")[1])
            yield pd.DataFrame({"path": [path], "part": [part], "documents": [len(ids)],
                                "tokens": [sum(counts)]})

    ordered = docs.repartitionByRange("id").sortWithinPartitions("id")
    written = stored(ordered.mapInPandas(
        write, "path string, part int, documents long, tokens long"), "token-file-list")
    # One row per file.
    before = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    return stored(written.withColumn("start", F.coalesce(F.sum("tokens").over(before), F.lit(0))),
                  "token-file-list")


class TokenFile:
    """Reads documents of one file, by place or in order."""

    def __init__(self, path: str):
        system, plain = files.storage(path)
        self.file = system.open_input_file(plain)
        tail = self._at(self.file.size() - 24, 24)
        head = self._at(0, 40)
        if head[:8] != MAGIC or tail[16:] != MAGIC:
            raise ValueError(f"not a complete token file: {path}")
        index, count = (int(x) for x in np.frombuffer(tail[:16], dtype="<u8"))
        raw = self._at(index, count * 21)
        numbers = np.frombuffer(raw[:8 * count], dtype="<i8").tolist()
        missing = raw[8 * count:9 * count]
        self.ids = [None if m else x for x, m in zip(numbers, missing)]
        self.ends = [40, *np.frombuffer(raw[9 * count:17 * count], dtype="<u8").tolist()]
        self.counts = np.frombuffer(raw[17 * count:], dtype="<u4").tolist()
        system, plain = files.storage(f"{path.rpartition('/')[0]}/{head[8:].hex()}.dictionary")
        with system.open_input_file(plain) as found:
            dictionary = found.read()
        if hashlib.sha256(dictionary).digest() != head[8:]:
            raise ValueError(f"the dictionary of {path} has changed")
        self.decompressor = zstandard.ZstdDecompressor(**_compression(dictionary))

    def _at(self, position: int, count: int) -> bytes:
        self.file.seek(position)
        return self.file.read(count)

    def document(self, place: int) -> np.ndarray:
        """Ids of the document at ``place``, reading its frame alone."""
        start, end = self.ends[place:place + 2]
        return np.frombuffer(self.decompressor.decompress(self._at(start, end - start)), dtype="<u4")

    def documents(self) -> Iterator[tuple[int | None, bytes]]:
        """(id, serialized ids) of all documents in order, reading many frames at once."""
        first = 0
        while first < len(self.ids):
            last = first + 1
            while last < len(self.ids) and self.ends[last + 1] - self.ends[first] <= _READ_BYTES:
                last += 1
            block = self._at(self.ends[first], self.ends[last] - self.ends[first])
            for place in range(first, last):
                start, end = (x - self.ends[first] for x in self.ends[place:place + 2])
                yield self.ids[place], self.decompressor.decompress(block[start:end])
            first = last


def read_token_files(written: DataFrame) -> DataFrame:
    """Per document of the listed files: ``doc_id``, ``start``, ``n_tokens``, ``ids_crc32``.

    ``start`` counts the tokens of all documents before it, ``ids_crc32`` is
    the checksum of its serialized ids.
    """
    def read(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for path, start in zip(batch["path"], batch["start"]):
                rows = []
                for doc_id, ids in TokenFile(path).documents():
                    rows.append((doc_id, start, len(ids) // 4, zlib.crc32(ids)))
                    start += len(ids) // 4
                    if len(rows) == 50_000:
                        yield _frame(rows)
                        rows = []
                yield _frame(rows)

    # One task for each file.
    files_each = written.select("path", "start").repartition(max(1, written.count()), "path")
    return files_each.mapInPandas(
        read, "doc_id long, start long, n_tokens long, ids_crc32 long")


def _frame(rows: list[tuple]) -> pd.DataFrame:
    found = pd.DataFrame(rows, columns=["doc_id", "start", "n_tokens", "ids_crc32"])
    return found.astype({"doc_id": "Int64"})

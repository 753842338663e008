"""Encodes texts with a public word-level BPE vocabulary and decodes them again.

Frequent words of the corpus are encoded once and compiled into a minimal acyclic
transducer: an automaton that shares prefixes and suffixes and whose edges add up to a
word's number, which leads to its ids. The file is shipped to every executor and mapped
into memory there. All other words are merged exactly by the vocabulary's own model, so the
ids equal those of the tokenizer the vocabulary belongs to.
"""

from __future__ import annotations

import hashlib
import json
import mmap
import os
import re
import struct
import tempfile
import unicodedata
import uuid
from collections import Counter
from collections.abc import Iterator

import pyarrow as pa
from pyspark import SparkFiles
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from shopseg.llm.common import Scratch

LEXICON_WORDS = 32_768
#: Steps of the histogram of word counts for each doubling of the count.
COUNT_STEPS = 16
MEMORY_WORDS = 400_000  # distinct words a task remembers at a time
FLUSH_ROWS = 500
#: Python counts these four controls as white space, the vocabulary's pattern does not.
SPLIT_WHITE = re.compile(r"[^\S\x1c-\x1f]+")


class Vocabulary:
    """Tokens, merges and special tokens read from a tokenizer file."""

    def __init__(self, text: str):
        data = json.loads(text)
        self.added = {t["content"]: t["id"] for t in data["added_tokens"]}
        self.tokens = {i: t for t, i in (data["model"]["vocab"] | self.added).items()}
        special = sorted(self.added, key=len, reverse=True)
        self.added_pattern = re.compile("|".join(map(re.escape, special))) if special else None
        # Words come here normalised and without special tokens.
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        self.merger = Tokenizer.from_str(json.dumps(data | {"normalizer": None, "added_tokens": []}))

    def merge(self, words: list[str]) -> list[list[int]]:
        """The ids of normalised words without white space."""
        return [e.ids for e in self.merger.encode_batch_fast(words, add_special_tokens=False)]

    def words(self, text: str) -> list[str]:
        """Normalised words between white space."""
        text = unicodedata.normalize("NFC", text)
        if "Σ" in text:  # a final sigma is lower-cased like any other
            text = text.replace("Σ", "σ")
        if any(c in text for c in "\x1c\x1d\x1e\x1f"):
            return [w for w in SPLIT_WHITE.split(text.lower()) if w]
        return text.lower().split()


def compile_lexicon(entries: dict[str, list[int]]) -> bytes:
    """The minimal acyclic transducer from words to id lists, as flat arrays.

    Words are added in byte order. States whose words are complete are merged with equal
    ones at once, so the automaton stays minimal. The number on an edge is how many words
    of its state come before it; along a path the numbers add up to the word's rank.
    """
    ordered = sorted((w.encode(), ids) for w, ids in entries.items())
    states: list[tuple[bool, tuple[tuple[int, int], ...]]] = []
    known: dict[tuple, int] = {}
    path: list[list] = [[False, []]]  # open states: final, finished edges

    def close(depth: int, previous: bytes) -> None:
        while len(path) > depth + 1:
            final, edges = path.pop()
            state = (final, tuple(edges))
            if state not in known:
                known[state] = len(states)
                states.append(state)
            path[-1][1].append((previous[len(path) - 1], known[state]))

    previous = b""
    for word, _ in ordered:
        common = len(os.path.commonprefix((word, previous)))
        close(common, previous)
        path.extend([False, []] for _ in word[common:])
        path[-1][0] = True
        previous = word
    close(0, previous)
    root = len(states)
    states.append((path[0][0], tuple(path[0][1])))
    sizes: list[int] = []
    heads, edges = [], []
    for final, out in states:  # targets always come before the states that lead to them
        total = int(final)
        heads.append(len(edges) // 3 << 1 | int(final))
        for label, target in out:
            edges += [label, target, total]
            total += sizes[target]
        sizes.append(total)
    heads.append(len(edges) // 3 << 1)
    starts, ids = [0], []
    for _, own in ordered:
        ids += own
        starts.append(len(ids))
    numbers = [root, len(heads), len(edges), len(starts), *heads, *edges, *starts, *ids]
    return struct.pack(f"<{len(numbers)}I", *numbers)


class Lexicon:
    """Looks words up in a compiled file that is mapped into memory."""

    def __init__(self, path: str):
        with open(path, "rb") as file:
            self.data = memoryview(mmap.mmap(file.fileno(), 0, access=mmap.ACCESS_READ)).cast("I")
        self.root, heads, edges, starts = self.data[:4]
        self.edges = 4 + heads
        self.starts = self.edges + edges
        self.ids = self.starts + starts
        self.steps: dict[int, tuple[int, int] | None] = {}  # edges looked at so far

    def _step(self, key: int) -> tuple[int, int] | None:
        data, state = self.data, key >> 8
        for at in range(self.edges + 3 * (data[4 + state] >> 1), self.edges + 3 * (data[5 + state] >> 1), 3):
            if data[at] == key & 255:
                return data[at + 1], data[at + 2]
        return None

    def find(self, word: str) -> list[int] | None:
        """The ids of a word, or None where the lexicon lacks it."""
        data, steps, state, rank = self.data, self.steps, self.root, 0
        for byte in word.encode():
            key = state << 8 | byte
            if key not in steps:
                if len(steps) > MEMORY_WORDS:
                    steps.clear()
                steps[key] = self._step(key)
            step = steps[key]
            if step is None:
                return None
            state, rank = step[0], rank + step[1]
        if not data[4 + state] & 1:
            return None
        return list(data[self.ids + data[self.starts + rank] : self.ids + data[self.starts + rank + 1]])


def frequent_words(documents: DataFrame, vocabulary_text: str, limit: int = LEXICON_WORDS) -> list[str]:
    """The most frequent words of all documents, at most ``limit``.

    A histogram of counts, of fixed size, gives the least count that a word needs, so only the
    chosen words reach the driver. Words of about the same count are taken or left together.
    """
    shared = documents.sparkSession.sparkContext.broadcast(vocabulary_text)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        vocabulary, seen = Vocabulary(shared.value), Counter()

        def flush() -> pa.RecordBatch:
            batch = pa.record_batch([pa.array(seen.keys(), pa.string()), pa.array(seen.values(), pa.int64())], names=["word", "n"])
            seen.clear()
            return batch

        for batch in batches:
            for text in batch.column("text"):
                seen.update(w for w in vocabulary.words(text.as_py() or "") if len(w) < 64)
                if len(seen) > MEMORY_WORDS:
                    yield flush()
        yield flush()

    scratch = Scratch(documents.sparkSession)
    counts = documents.select("text").mapInArrow(count, "word string, n long").groupBy("word").agg(F.sum("n").alias("n"))
    counts = scratch.write(counts.select("word", F.floor(F.log2("n") * COUNT_STEPS).alias("step")), "word-counts")
    least, words = None, 0
    for row in sorted(counts.groupBy("step").count().collect(), reverse=True):
        words += row["count"]
        if words > limit:
            break
        least = row["step"]
    found = [] if least is None else [r["word"] for r in counts.filter(F.col("step") >= least).select("word").collect()]
    scratch.drop(counts)
    return found


def encode_documents(documents: DataFrame, vocabulary_path: str, with_ids: bool = False) -> DataFrame:
    """Token count and digests of ids and decoded text for every whole document.

    ``ids_sha256`` covers the decimal ids joined by one space, ``decoded_sha256`` the text
    that the ids decode to. With ``with_ids`` the ids are returned too. NULL texts count as
    empty and have no tokens. ``vocabulary_path`` is read here, not on the executors.
    """
    spark = documents.sparkSession
    with open(vocabulary_path, encoding="utf-8") as file:
        vocabulary_text = file.read()
    vocabulary = Vocabulary(vocabulary_text)
    words = frequent_words(documents, vocabulary_text)
    entries = dict(zip(words, vocabulary.merge(words)))
    name = f"lexicon-{uuid.uuid4().hex}.bin"
    lexicon_path = os.path.join(tempfile.mkdtemp(prefix="lexicon-"), name)
    with open(lexicon_path, "wb") as file:
        file.write(compile_lexicon(entries))
    spark.sparkContext.addFile(lexicon_path)
    shared = spark.sparkContext.broadcast(vocabulary_text)

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        vocabulary, lexicon = Vocabulary(shared.value), Lexicon(SparkFiles.get(name))
        tokens = vocabulary.tokens
        memory: dict[str, tuple[str, str, int]] = {}

        def encode_text(text: str) -> list[tuple[str, str, int]]:
            words = vocabulary.words(text)
            new = set(words).difference(memory)
            if new and len(memory) > MEMORY_WORDS:
                memory.clear()
                new = set(words)
            found = {w: lexicon.find(w) for w in new}
            unseen = [w for w, ids in found.items() if ids is None]
            found.update(zip(unseen, vocabulary.merge(unseen)))
            for word, ids in found.items():
                memory[word] = (" ".join(map(str, ids)), " ".join([tokens[i] for i in ids]), len(ids))
            return [memory[w] for w in words]

        def encode_whole(text: str) -> list[tuple[str, str, int]]:
            if vocabulary.added_pattern is None or not vocabulary.added_pattern.search(text):
                return encode_text(text)
            found, at = [], 0
            for special in vocabulary.added_pattern.finditer(text):
                found += encode_text(text[at : special.start()])
                found.append((str(vocabulary.added[special[0]]), special[0], 1))
                at = special.end()
            return found + encode_text(text[at:])

        def result(rows: list[tuple]) -> pa.RecordBatch:
            columns = list(zip(*rows))
            types = [doc_type, pa.int64(), pa.string(), pa.string(), *[pa.list_(pa.int32())] * with_ids]
            return pa.record_batch([pa.array(c, t) for c, t in zip(columns, types)], names=names)

        names = ["doc_id", "n_tokens", "ids_sha256", "decoded_sha256", *["ids"] * with_ids]
        for batch in batches:
            doc_type, rows = batch.column("doc_id").type, []
            for doc_id, text in zip(batch.column("doc_id"), batch.column("text")):
                words = [w for w in encode_whole(text.as_py() or "") if w[2]]
                ids = " ".join([w[0] for w in words])
                row = (
                    doc_id.as_py(), sum([w[2] for w in words]), hashlib.sha256(ids.encode()).hexdigest(),
                    hashlib.sha256(" ".join([w[1] for w in words]).encode()).hexdigest(),
                )
                rows.append((*row, [int(i) for i in ids.split()]) if with_ids else row)
                if len(rows) == FLUSH_ROWS:
                    yield result(rows)
                    rows = []
            if rows:
                yield result(rows)

    schema = f"doc_id {documents.schema['doc_id'].dataType.simpleString()}, n_tokens long, ids_sha256 string, decoded_sha256 string"
    return documents.select("doc_id", "text").mapInArrow(encode, schema + ", ids array<int>" * with_ids)

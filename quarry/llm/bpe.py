"""Byte-level BPE encoding and decoding with a lexicon automaton of frequent words.

Encoding a word means merging its byte pairs again and again, yet a corpus uses
the same words all the time.  So the corpus's most frequent words are encoded
once and compiled into a minimal acyclic automaton: words share their beginnings
and their endings, and the outputs along a word's path add up to its number,
which leads to its ids.  Workers map the compiled file into memory and walk it
for all words of a batch at once.  Any other word is merged exactly, so the
lexicon changes the speed and never the ids.
"""

from __future__ import annotations

import heapq
import io
import json
import os
import unicodedata
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark import SparkFiles
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.llm.frames import carried, column, restored, with_carried
from quarry.llm.words import slices
from quarry.session import run_dir, stored

#: The most words in the lexicon.
FREQUENT = 1 << 17
#: Steps in which a doubling of a word's count is told apart when the lexicon's least count is chosen.
_STEPS = 8
#: The most bytes of a word in the lexicon.
_LONGEST = 24
#: Merged words that a worker remembers, and bytes of text that it encodes at once.
_REMEMBERED = 1 << 16
_AT_ONCE = 1 << 20

_LETTER, _NUMBER, _SPACE, _OTHER = range(4)
_WHITE = [*range(0x09, 0x0E), 0x20, 0x85, 0xA0, 0x1680, *range(0x2000, 0x200B), 0x2028, 0x2029, 0x202F, 0x205F, 0x3000]


class Vocabulary:
    """The tokens and merges of a byte-level BPE tokenizer file."""

    def __init__(self, model: dict):
        # Printable bytes stand for themselves in the file, the others for characters from 256 on.
        plain = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
        others = [b for b in range(256) if b not in plain]
        byte = {chr(b): b for b in plain} | {chr(256 + i): b for i, b in enumerate(others)}
        self.special = {t["content"]: t["id"] for t in model["added_tokens"]}
        ids = {bytes(byte[c] for c in token): i for token, i in model["model"]["vocab"].items() if token not in self.special}
        self.bytes = [b""] * (1 + max([*ids.values(), *self.special.values()]))
        for token, i in [*ids.items(), *((t.encode(), i) for t, i in self.special.items())]:
            self.bytes[i] = token
        self.start = [ids.get(bytes([b])) for b in range(256)]
        self.merges: dict[tuple[int, int], tuple[int, int]] = {}
        for rank, merge in enumerate(model["model"]["merges"]):
            a, b = (bytes(byte[c] for c in t) for t in (merge.split(" ") if isinstance(merge, str) else merge))
            self.merges[ids[a], ids[b]] = (rank, ids[a + b])

    def merged(self, word: bytes) -> list[int]:
        """The ids of a word: the pair of lowest rank is merged first, the leftmost of equals."""
        ids: list[int | None] = [self.start[b] for b in word]
        after, before = list(range(1, len(ids) + 1)), list(range(-1, len(ids) - 1))
        merges = self.merges
        heap = [(*m, i, i + 1) for i, pair in enumerate(zip(ids, ids[1:])) if (m := merges.get(pair))]
        heapq.heapify(heap)
        while heap:
            rank, new, i, j = heapq.heappop(heap)
            if ids[i] is None or j >= len(ids) or after[i] != j or ids[j] is None or merges.get((ids[i], ids[j])) != (rank, new):
                continue
            ids[i], ids[j] = new, None
            after[i] = k = after[j]
            if k < len(ids):
                before[k] = i
                if m := merges.get((new, ids[k])):
                    heapq.heappush(heap, (*m, i, k))
            if (h := before[i]) >= 0 and (m := merges.get((ids[h], new))):
                heapq.heappush(heap, (*m, h, i))
        return [i for i in ids if i is not None]


def encode(docs: DataFrame, tokenizer: str, text: str = "text", frequent: int = FREQUENT) -> DataFrame:
    """The documents with ``ids``: the text's token ids as little-endian 32-bit integers.

    ``tokenizer`` is the path of a byte-level BPE tokenizer file on the driver.  Special tokens
    that stand in a text get their own id; none are added.  A NULL text is taken as empty and
    has no ids.  A column named ``ids`` is replaced.
    """
    spark = docs.sparkSession
    with open(tokenizer, encoding="utf-8") as file:
        model = json.load(file)
    vocabulary = Vocabulary(model)
    rows = docs.select(column(text).alias("text"))
    counted = stored(
        rows.select(F.explode(F.regexp_extract_all("text", F.lit(r" ?\p{L}+"), F.lit(0))).alias("word")).groupBy("word").count(), "words"
    )
    common = _most_frequent(counted.where((F.octet_length("word") <= _LONGEST) & (F.col("count") > 1)), frequent).collect()
    lexicon = {row["word"].encode(): vocabulary.merged(row["word"].encode()) for row in common}
    name = _share(spark, "lexicon", compile_lexicon(lexicon))
    shared = spark.sparkContext.broadcast(model)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = Encoder(Vocabulary(shared.value), Lexicon(SparkFiles.get(name)))
        for batch in batches:
            for part in slices(batch, 1, _AT_ONCE):
                yield pa.RecordBatch.from_arrays(
                    [*part.columns, encoder.encode([t or "" for t in part.column(1).to_pylist()])], ["carried", "text", "ids"]
                )

    frame = carried(docs, text)
    shape = with_carried(frame, "text string, ids binary")
    return restored(frame.mapInArrow(run, shape), docs.columns, text, ["ids"])


def _most_frequent(counted: DataFrame, most: int) -> DataFrame:
    """The words with the largest counts, at most ``most``; words of about the same count go in or stay out together."""
    graded = counted.select("word", F.floor(F.log2("count") * _STEPS).alias("grade"))
    least, words = None, 0
    for row in sorted(graded.groupBy("grade").count().collect(), reverse=True):  # a few hundred grades at most
        words += row["count"]
        if words > most:
            break
        least = row["grade"]
    return graded.where(F.col("grade") >= F.lit(least)).select("word")


def decode(encoded: DataFrame, tokenizer: str, ids: str = "ids", text: str = "decoded") -> DataFrame:
    """The rows with ``text``: what the token ids in ``ids`` spell, special tokens included.

    Bytes that are no valid UTF-8 become replacement characters; NULL ids spell nothing.  A
    column named like the result is replaced, and ``ids`` is left out.
    """
    with open(tokenizer, encoding="utf-8") as file:
        tokens = Vocabulary(json.load(file)).bytes
    shared = encoded.sparkSession.sparkContext.broadcast(tokens)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pool = np.frombuffer(b"".join(shared.value), np.uint8)
        lengths = np.array([len(t) for t in shared.value])
        starts = np.cumsum(lengths) - lengths
        for batch in batches:
            for part in slices(batch, 1, _AT_ONCE):
                texts = []
                for value in part.column(1).to_pylist():
                    found = np.frombuffer(value or b"", "<u4")
                    texts.append(_gather(pool, starts[found], lengths[found]).tobytes().decode(errors="replace"))
                yield pa.RecordBatch.from_arrays([part.column(0), pa.array(texts, pa.string())], ["carried", "text"])

    rows = carried(encoded, ids)
    out = rows.mapInArrow(run, with_carried(rows, "text string"))
    kept = [column(c, "carried") for c in encoded.columns if c not in (ids, text)]
    return out.select(*kept, F.col("text").alias(text))


# --- words of a text


@lru_cache(1)
def _classes() -> np.ndarray:
    kinds = {"L": _LETTER, "N": _NUMBER}
    table = np.array([kinds.get(unicodedata.category(chr(c))[0], _OTHER) for c in range(0x110000)], np.uint8)
    table[_WHITE] = _SPACE
    return table


def split_words(texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """Where each word begins in the texts' joined UTF-8 bytes, and each text's first word.

    Words are runs of letters, of digits or of other marks, each with a space before it if
    there is one; the endings 's 't 're 've 'm 'll 'd; and the white space that is left.
    """
    codes = np.frombuffer("".join(texts).encode("utf-32-le"), "<u4")
    ends = np.cumsum([len(t) for t in texts])
    kinds = np.append(_classes()[codes], _SPACE)
    codes = np.append(codes, np.zeros(4, np.uint32))
    n = len(codes) - 4
    edge = np.zeros(n + 5, bool)  # a text begins, or all end
    edge[0] = edge[ends] = True
    begins = edge[: n + 1].copy()
    begins[1:] |= kinds[1:] != kinds[:-1]
    meets = np.flatnonzero((kinds[1:] != _SPACE) & (kinds[:-1] == _SPACE) & ~edge[1 : n + 1])  # last white space before a mark
    begins[meets] = True
    begins[meets[codes[meets] == 0x20] + 1] = False
    quotes = np.flatnonzero((codes[:n] == 0x27) & begins[:n])
    one, two = codes[quotes + 1], codes[quotes + 2]
    short = np.isin(one, [ord(c) for c in "stmd"]) & ~edge[quotes + 1]
    long = np.zeros(len(quotes), bool)
    for a, b in ("re", "ve", "ll"):
        long |= (one == ord(a)) & (two == ord(b))
    long &= ~edge[quotes + 1] & ~edge[quotes + 2]
    begins[quotes[short | long] + 1] = False
    begins[quotes[short] + 2] |= kinds[quotes[short] + 2] != _SPACE
    rest = quotes[long] + 3
    begins[rest] |= kinds[rest] != _SPACE
    places = np.concatenate([[0], np.cumsum(1 + (codes[:n] >= 0x80) + (codes[:n] >= 0x800) + (codes[:n] >= 0x10000))])
    begins[n] = False
    at = np.flatnonzero(begins)
    return places[at], np.searchsorted(at, np.concatenate([[0], ends]))


def _gather(pool: np.ndarray, starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """The stretches of the pool one after another."""
    shift = starts - (np.cumsum(lengths) - lengths)
    return pool[np.repeat(shift, lengths) + np.arange(int(lengths.sum()))]


class Encoder:
    """Encodes lists of texts; remembers the words that it had to merge."""

    def __init__(self, vocabulary: Vocabulary, lexicon: Lexicon):
        self.vocabulary, self.lexicon, self.merged = vocabulary, lexicon, {}

    def encode(self, texts: list[str]) -> pa.Array:
        parts, first = self._parts(texts)
        data = np.frombuffer("".join(parts).encode(), np.uint8)
        starts, begins = split_words(parts)
        ends = np.append(starts[1:], len(data))
        lengths, places = self.lexicon.find(data, starts, ends)
        unseen = np.flatnonzero(lengths == 0)
        raw = data.tobytes()
        ids = [self._word(raw[a:b]) for a, b in zip(starts[unseen].tolist(), ends[unseen].tolist())]
        lengths[unseen] = [len(i) // 4 for i in ids]
        places[unseen] = len(self.lexicon.ids) + np.cumsum(lengths[unseen]) - lengths[unseen]
        pool = [self.lexicon.ids, np.frombuffer(b"".join(ids), "<u4")]
        size = sum(map(len, pool))
        for part, text in enumerate(parts):
            if text in self.vocabulary.special:
                own = slice(begins[part], begins[part + 1])
                lengths[own], lengths[begins[part]], places[begins[part]] = 0, 1, size
                pool.append(np.array([self.vocabulary.special[text]], np.uint32))
                size += 1
        found = _gather(np.concatenate(pool), places, lengths)
        bounds = 4 * np.concatenate([[0], np.cumsum(lengths)])[begins[first]]
        return pa.Array.from_buffers(
            pa.binary(), len(texts), [None, pa.py_buffer(bounds.astype(np.int32)), pa.py_buffer(found.astype("<u4"))]
        )

    def _parts(self, texts: list[str]) -> tuple[list[str], list[int]]:
        """The texts cut around special tokens, which are words of their own, and each text's first part."""
        parts, first = [], [0]
        for text in texts:
            for special in self.vocabulary.special:
                while special in text:
                    before, _, text = text.partition(special)
                    parts += [before, special]
            parts.append(text)
            first.append(len(parts))
        return parts, first

    def _word(self, word: bytes) -> bytes:
        ids = self.merged.get(word)
        if ids is None:
            if len(self.merged) >= _REMEMBERED:
                self.merged.clear()
            ids = self.merged[word] = np.array(self.vocabulary.merged(word), "<u4").tobytes()
        return ids


# --- the automaton


def compile_lexicon(words: dict[bytes, list[int]]) -> bytes:
    """The automaton of the words as a file for ``Lexicon``.

    States are kept only if no other has the same arcs and ending, so words share endings.
    A state knows how many words end below it; an arc's output is the number of words that
    come before all those behind it, so outputs on a path add up to the word's rank.
    """
    order = sorted(words)
    known: dict[tuple, int] = {}
    final: list[bool] = []
    arcs: list[tuple] = []
    path: list[tuple[list, bool]] = [([], False)]  # arcs and ending of the states of the last word

    def close(depth: int, word: bytes) -> None:
        while len(path) > depth + 1:
            own, ends = path.pop()
            key = (ends, *own)
            if key not in known:
                known[key] = len(final) + 2
                final.append(ends)
                arcs.append(tuple(own))
            path[-1][0].append((word[len(path) - 1], known[key]))

    last = b""
    for word in order:
        shared = len(os.path.commonprefix([last, word]))
        close(shared, last)
        path += [([], i == len(word) - 1) for i in range(shared, len(word))]
        last = word
    close(0, last)
    # State 0 is nowhere, state 1 the beginning.
    states = [((), False), (tuple(path[0][0]), False), *zip(arcs, final, strict=True)]
    letters = sorted({b for own, _ in states for b, _ in own})
    kind = np.zeros(256, np.int32)
    kind[letters] = np.arange(1, len(letters) + 1)
    width = len(letters) + 1
    following, output = np.zeros((len(states), width), np.int32), np.zeros((len(states), width), np.int32)
    below = np.zeros(len(states), np.int64)
    for state in [*range(2, len(states)), 1]:  # a state comes after those that it leads to
        own, ends = states[state]
        below[state] = ends
        for letter, target in own:
            following[state, kind[letter]], output[state, kind[letter]] = target, below[state]
            below[state] += below[target]
    ids = [words[w] for w in order]
    lengths = np.array([len(i) for i in ids], np.int32)
    parts = {
        "kind": kind, "following": following.ravel(), "output": output.ravel(), "final": np.array([e for _, e in states], np.int32),
        "lengths": lengths, "ids": np.array([x for i in ids for x in i], np.int32),
    }
    out = io.BytesIO()
    out.write(np.array([len(p) for p in parts.values()], np.int32).tobytes())
    for part in parts.values():
        out.write(part.astype(np.int32).tobytes())
    return out.getvalue()


class Lexicon:
    """A compiled lexicon, mapped into memory: workers of one machine share its pages."""

    def __init__(self, path: str):
        mapped = np.memmap(path, np.int32, "r")
        cuts = np.cumsum([6, *mapped[:6]])
        self.kind, self.following, self.output, self.final, self.lengths, ids = (
            mapped[a:b] for a, b in zip(cuts[:-1], cuts[1:], strict=True)
        )
        self.ids = np.array(ids).view(np.uint32)
        self.width = len(self.following) // len(self.final)
        self.places = np.cumsum(self.lengths) - self.lengths

    def find(self, data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """For each word its number of ids and where they begin; 0 ids for words that are not here."""
        sizes = ends - starts
        lengths, places = np.zeros(len(starts), np.int64), np.zeros(len(starts), np.int64)
        live = np.flatnonzero(sizes <= _LONGEST)
        state, rank = np.ones(len(live), np.int64), np.zeros(len(live), np.int64)
        for depth in range(_LONGEST + 1):
            done = sizes[live] == depth
            hit = done & (self.final[state] == 1)
            lengths[live[hit]], places[live[hit]] = self.lengths[rank[hit]], self.places[rank[hit]]
            going = ~done & (state > 0)
            live, state, rank = live[going], state[going], rank[going]
            if not len(live):
                break
            arc = state * self.width + self.kind[data[starts[live] + depth]]
            state, rank = self.following[arc].astype(np.int64), rank + self.output[arc]
        return lengths, places


def _share(spark: SparkSession, name: str, data: bytes) -> str:
    """Puts a file into the shared working folder for executors to fetch; returns its name there."""
    path = spark._jvm.org.apache.hadoop.fs.Path(run_dir(spark, name) + "-" + name)
    stream = path.getFileSystem(spark._jsc.hadoopConfiguration()).create(path)
    stream.write(bytearray(data))
    stream.close()
    spark.sparkContext.addFile(path.toString())
    return path.getName()

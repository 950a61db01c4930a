"""Secret scans with a trigram index in front of the regular expressions.

From each rule's pattern follows a Boolean query over trigrams that every match
must contain, such as ``aki AND kia``.  Texts are indexed slice by slice: the
postings of the trigrams that some query asks for are read off the byte buffer
in one pass, the queries intersect and unite them, and only the texts that are
left are searched.  A rule whose pattern demands no trigram searches all texts.
"""

from __future__ import annotations

import re
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import reduce
from re import _constants as op
from re import _parser as parser

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from quarry.llm.frames import carried, restored, with_carried
from quarry.llm.words import slices


@dataclass(frozen=True)
class Rule:
    """A kind of secret: matches of ``pattern`` whose ``group`` has ``least`` characters or more."""

    kind: str
    pattern: str
    group: int = 0
    least: int = 0
    ignore_case: bool = False

    def compiled(self) -> re.Pattern[str]:
        return re.compile(self.pattern, re.ASCII | (re.IGNORECASE if self.ignore_case else 0))


#: Values assigned to telling names, cloud access keys, and long runs of hex digits.
BASE_RULES = (
    Rule("assign", r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", 2, 6, ignore_case=True),
    Rule("access", r"AKIA[A-Z0-9]{16,}"),
    Rule("hex", r"[0-9a-f]{24,}"),
)
#: A private key from its first line to its last; where the last line is missing, the key ends
#: with its base64 lines.
_PRIVATE_KEY = (
    r"-----BEGIN [A-Z0-9 ]*PRIVATE KEY-----"
    r"(?:(?:[^-]++|-(?!----(?:BEGIN|END) ))*+-----END [A-Z0-9 ]*PRIVATE KEY-----"
    r"|(?:(?:[\s>#\"',]|\\[nr])+(?:Proc-Type|DEK-Info):\x20*[^\s\\]+)*+"
    r"(?:(?:(?:[\s>#\"',]|\\[nr])++[A-Za-z0-9+/]{20,}+=*+)++(?:(?:\r?\n|\\n)[>#\x20\t]*+[A-Za-z0-9+/]++=*+(?=\s*?(?:\n|\Z)|[\"'\\]))?+)?+)"
)
#: Published formats of tokens and keys.
RULES = (
    *BASE_RULES,
    Rule("private_key", _PRIVATE_KEY),
    Rule("repository_token", r"gh[opsu]_[A-Za-z0-9]{36,}"),
    Rule("chat_token", r"xox[abprs]-[A-Za-z0-9-]{10,}"),
    Rule("web_token", r"eyJ[A-Za-z0-9_-]{8,}\.eyJ[A-Za-z0-9_-]{8,}\.[A-Za-z0-9_-]{8,}"),
)

#: A trigram, ("and", parts), ("or", parts), or None where anything may match.
Query = str | tuple[str, tuple] | None
_MOST_STRINGS = 64


def find_secrets(docs: DataFrame, text: str = "text", rules: Sequence[Rule] = RULES, mask: str | None = None) -> DataFrame:
    """The documents with ``secrets``: an array of (kind, start, end) by start, then in the rules' order.

    Places count code points, the end exclusive.  Matches of one rule do not overlap; those
    of different rules may.  With ``mask``, that string takes the place of every stretch of
    secrets in the text.  A NULL text stays NULL and has none.  A column named ``secrets``
    is replaced.
    """
    rules = tuple(rules)
    queries = [trigram_query(rule) for rule in rules]
    wanted = np.zeros(1 << 24, bool)
    wanted[[_code(t) for q in queries for t in _trigrams(q)]] = True
    codes = np.flatnonzero(wanted).astype(np.uint32)

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        patterns = [rule.compiled() for rule in rules]
        asked = np.zeros(1 << 24, bool)
        asked[codes] = True
        for batch in batches:
            for part in slices(batch, 1):
                texts = part.column(1).to_pylist()
                postings = _postings([(t or "").encode() for t in texts], asked)
                found: list[list[tuple[int, int, int]]] = [[] for _ in texts]
                for i, (rule, pattern, query) in enumerate(zip(rules, patterns, queries, strict=True)):
                    for t in _matching(query, postings, len(texts)).tolist():
                        for m in pattern.finditer(texts[t] or ""):
                            if m.end(rule.group) - m.start(rule.group) >= rule.least:
                                found[t].append((m.start(), i, m.end()))
                for spans in found:
                    spans.sort()
                secrets = [[{"kind": rules[i].kind, "start": a, "end": b} for a, i, b in spans] for spans in found]
                if mask is not None:
                    texts = [_masked(t, spans, mask) if spans else t for t, spans in zip(texts, found, strict=True)]
                yield pa.RecordBatch.from_arrays(
                    [part.column(0), pa.array(texts, pa.string()), pa.array(secrets, shape_of_secrets)], ["carried", "text", "secrets"]
                )

    shape_of_secrets = pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int64()), ("end", pa.int64())]))
    rows = carried(docs, text)
    shape = with_carried(rows, "text string, secrets array<struct<kind:string,start:long,end:long>>")
    return restored(rows.mapInArrow(scan, shape), docs.columns, text, ["secrets"])


def _masked(text: str, spans: list[tuple[int, int, int]], mask: str) -> str:
    pieces, at = [], 0
    for begin, _, end in spans:
        if begin >= at:
            pieces += [text[at:begin], mask]
        at = max(at, end)
    return "".join([*pieces, text[at:]])


# --- queries from patterns


def trigram_query(rule: Rule) -> Query:
    """What a text must contain for the rule to match, in lower case."""
    strings, query = _read(parser.parse(rule.pattern))
    return _both(query, _any_of(strings))


def _read(items: Sequence) -> tuple[set[str], Query]:
    """The strings with which a sequence may end, if its last items spell them out, and what else it demands."""
    strings, query = {""}, None
    for code, value in items:
        own, demand = _spelled(code, value)
        query = _both(query, demand)
        if own is None or len(own) * len(strings) > _MOST_STRINGS:
            query = _both(query, _any_of(strings))
            strings = own if own is not None and len(own) <= _MOST_STRINGS else {""}
        else:
            strings = {a + b for a in strings for b in own}
    return strings, query


def _spelled(code: int, value) -> tuple[set[str] | None, Query]:
    """All strings that an item can be, or None if they are many or unknown; and what it demands."""
    if code is op.LITERAL and value < 128:
        return {chr(value).lower()}, None
    if code is op.IN and all(c is op.LITERAL and v < 128 for c, v in value):
        return {chr(v).lower() for _, v in value}, None
    if code in (op.AT, op.ASSERT, op.ASSERT_NOT):
        return {""}, None
    if code is op.SUBPATTERN:
        return _whole(value[3])
    if code is op.BRANCH:
        parts = [_whole(p) for p in value[1]]
        if all(own is not None for own, _ in parts):
            return set().union(*(own for own, _ in parts)), None
        demands = [demand if own is None else _any_of(own) for own, demand in parts]
        return None, None if None in demands else ("or", tuple(demands))
    if code in (op.MAX_REPEAT, op.MIN_REPEAT, op.POSSESSIVE_REPEAT):
        least, most, inner = value
        own, demand = _whole(inner)
        if (least, most) == (0, 1) and own is not None:
            return own | {""}, None
        return None, None if not least else demand if own is None else _any_of(own)
    return None, None


def _whole(items: Sequence) -> tuple[set[str] | None, Query]:
    """As ``_spelled``, for a sequence."""
    strings = {""}
    for code, value in items:
        own, _ = _spelled(code, value)
        if own is None or len(own) * len(strings) > _MOST_STRINGS:
            rest, query = _read(items)
            return None, _both(query, _any_of(rest))
        strings = {a + b for a in strings for b in own}
    return strings, None


def _any_of(strings: set[str]) -> Query:
    """One of the strings occurs; says nothing if one is too short for a trigram."""
    if any(len(s) < 3 for s in strings):
        return None
    return ("or", tuple(("and", tuple(sorted({s[i : i + 3] for i in range(len(s) - 2)}))) for s in sorted(strings)))


def _both(a: Query, b: Query) -> Query:
    return b if a is None else a if b is None else ("and", (a, b))


def _trigrams(query: Query) -> set[str]:
    if query is None or isinstance(query, str):
        return {query} - {None}
    return set().union(*map(_trigrams, query[1]))


# --- the index of a slice of texts


def _code(trigram: str) -> int:
    return int.from_bytes(trigram.encode(), "little")


def _postings(texts: list[bytes], asked: np.ndarray) -> dict[int, np.ndarray]:
    """For each trigram that is asked for and occurs, the texts that it occurs in, ascending."""
    data = np.frombuffer(b"\n".join(texts).lower(), np.uint8)
    if len(data) < 3:
        return {}
    codes = data[:-2].astype(np.uint32)
    codes |= data[1:-1].astype(np.uint32) << np.uint32(8)
    codes |= data[2:].astype(np.uint32) << np.uint32(16)
    at = np.flatnonzero(asked[codes])
    if not len(at):
        return {}
    ends = np.cumsum([len(t) + 1 for t in texts])
    pairs = np.unique(codes[at].astype(np.int64) << 32 | np.searchsorted(ends, at, "right"))
    trigrams, first = np.unique(pairs >> 32, return_index=True)
    return dict(zip(trigrams.tolist(), np.split(pairs & 0xFFFFFFFF, first[1:]), strict=True))


def _matching(query: Query, postings: dict[int, np.ndarray], n: int) -> np.ndarray:
    if query is None:
        return np.arange(n)
    if isinstance(query, str):
        return postings.get(_code(query), np.empty(0, np.int64))
    join = np.intersect1d if query[0] == "and" else np.union1d
    return reduce(join, (_matching(q, postings, n) for q in query[1]))

"""Secrets in texts, found through a trigram index of each batch.

Each rule's regular expression is turned into a Boolean query over trigrams that any match must hold.
The texts of a batch are indexed by the trigrams that the queries ask for, the postings are combined,
and the regular expression runs on the texts that remain. A rule without mandatory trigrams
runs on every text.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from re import _constants as op
from re import _parser as parser
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from telemetra.llm.words import flat_text, slices


class Rule(NamedTuple):
    """A kind of secret: ``pattern``, and the least length of ``group`` for a match to count."""

    kind: str
    pattern: str
    group: int = 0
    least: int = 1


#: A private key: its BEGIN line, headers, base64 lines and, where it comes next, its END line. Other text between a BEGIN and an
#: END line is no key. Line ends may be escaped (``\\n``), and lines indented or quoted.
KEY_NAME = r"[A-Z ]*PRIVATE KEY(?: BLOCK)?-----"
KEY_GAP = r"(?:\\[nrt]|[^A-Za-z0-9+/=\\]){1,16}"
PRIVATE_KEY = (
    rf"-----BEGIN {KEY_NAME}(?:(?:{KEY_GAP}[A-Z][A-Za-z-]*:\x20[^\n\\]*)*(?:{KEY_GAP}[A-Za-z0-9+/]{{16,}}={{0,2}})+"
    rf"(?:{KEY_GAP}[A-Za-z0-9+/]+(?:=+|(?![^\n\r\\\"'])))?(?:{KEY_GAP}=[A-Za-z0-9+/]{{4}})?)?(?:{KEY_GAP}?-----END {KEY_NAME})?")

RULES = (
    Rule("assign", r"""(?i:(password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", 2, 6),
    Rule("access", r"AKIA[A-Z0-9]+", 0, 20),
    Rule("hex", r"[0-9a-f]{24,}"),
    Rule("private_key", PRIVATE_KEY),
    Rule("code_host", r"gh[oprsu]_[A-Za-z0-9]{36,}"),
    Rule("chat", r"xox[abprs]-[A-Za-z0-9-]{10,}"),
    Rule("maps", r"AIza[A-Za-z0-9_-]{35}"),
    Rule("web_token", r"eyJ[A-Za-z0-9_-]{10,}\.[A-Za-z0-9_-]{10,}\.[A-Za-z0-9_-]{10,}"),
)

#: A pattern's query: every clause must hold; a clause holds if all trigrams of one of its members occur.
Query = list[list[frozenset[str]]]
MOST_STRINGS = 64


def trigram_query(pattern: str) -> Query:
    """The trigrams, in lower case, that each match of ``pattern`` must hold; an empty query asks for nothing."""
    clauses: Query = []

    def close(strings: set[str]) -> None:
        if strings and all(len(x) >= 3 for x in strings):
            clauses.append([frozenset(x[i : i + 3] for i in range(len(x) - 2)) for x in sorted(strings)])

    def alone(items) -> set[str] | None:
        """All strings that ``items`` can match, or None if they are many or unbounded."""
        strings = {""}
        for kind, what in items:
            own = one(kind, what)
            if own is None or len(strings) * len(own) > MOST_STRINGS:
                return None
            strings = {x + y for x in strings for y in own}
        return strings

    def one(kind, what) -> set[str] | None:
        if kind is op.LITERAL:
            return {chr(what).lower()}
        if kind is op.IN and all(k is op.LITERAL for k, _ in what):
            return {chr(x).lower() for _, x in what}
        if kind is op.SUBPATTERN:
            return alone(what[-1])
        if kind is op.BRANCH:
            parts = [alone(x) for x in what[1]]
            return None if None in parts else set().union(*parts)
        if kind is op.MAX_REPEAT and what[1] != op.MAXREPEAT and what[1] <= 8 and (body := alone(what[2])) is not None:
            out, now = set(), {""}
            for times in range(what[1] + 1):
                out |= now if times >= what[0] else set()
                now = {x + y for x in now for y in body}
                if len(now) > MOST_STRINGS:
                    return None
            return out
        return None

    def walk(items) -> None:
        strings = {""}
        for kind, what in items:
            own = one(kind, what)
            if own is not None and len(strings) * len(own) <= MOST_STRINGS:
                strings = {x + y for x in strings for y in own}
                continue
            close(strings)
            strings = own if own is not None else {""}
            if own is None and kind is op.SUBPATTERN:
                walk(what[-1])
            elif own is None and kind is op.MAX_REPEAT and what[0] > 0:
                walk(what[2])
        close(strings)

    walk(parser.parse(pattern))
    return clauses


class Scanner:
    """Rules compiled once, and the search through the texts of a batch."""

    def __init__(self, rules: tuple[Rule, ...] = RULES):
        self.rules = [(x, re.compile(x.pattern, re.ASCII), trigram_query(x.pattern)) for x in rules]
        wanted = {t.encode() for _, _, q in self.rules for clause in q for member in clause for t in member if t.isascii()}
        self.codes = np.array(sorted(int.from_bytes(t, "little") for t in wanted), dtype=np.uint32)
        self.mark = np.zeros(1 << 13, dtype=bool)
        self.mark[self._slot(self.codes)] = True

    @staticmethod
    def _slot(codes: np.ndarray) -> np.ndarray:
        return (codes * np.uint32(2654435769)) >> np.uint32(19)

    def postings(self, text: pa.Array) -> dict[int, np.ndarray]:
        """Numbers of the texts that hold each wanted trigram, by its code."""
        flat, offsets = flat_text(text, lower=True)
        if len(flat) < 3:
            return {}
        codes = flat[:-2].astype(np.uint32) | flat[1:-1].astype(np.uint32) << np.uint32(8) | flat[2:].astype(np.uint32) << np.uint32(16)
        at = np.flatnonzero(self.mark[self._slot(codes)])
        at = at[np.isin(codes[at], self.codes)]
        both = np.unique((codes[at].astype(np.int64) << 32) | (np.searchsorted(offsets, at, side="right") - 1))
        found, where = np.unique(both >> 32, return_index=True)
        return {int(c): x & 0xFFFFFFFF for c, x in zip(found, np.split(both, where[1:]), strict=False)}

    def _holding(self, query: Query, postings: dict[int, np.ndarray], count: int) -> np.ndarray:
        rows, none = np.arange(count), np.zeros(0, np.int64)
        for clause in query:
            some = none
            for member in clause:
                own = rows
                for t in member:
                    own = np.intersect1d(own, postings.get(int.from_bytes(t.encode(), "little"), none)) if t.isascii() else own
                some = np.union1d(some, own)
            rows = some
        return rows

    def spans(self, text: pa.Array) -> list[list[tuple[int, int, int]]]:
        """``(start, rule number, end)`` of each secret of each text in order, in code points, end exclusive."""
        found: list[list[tuple[int, int, int]]] = [[] for _ in range(len(text))]
        index = self.postings(text)
        texts = text.to_pylist()
        for k, (rule, pattern, query) in enumerate(self.rules):
            for i in self._holding(query, index, len(texts)):
                found[i] += [(m.start(), k, m.end()) for m in pattern.finditer(texts[i] or "")
                             if m.end(rule.group) - m.start(rule.group) >= rule.least]
        return [sorted(x) for x in found]


def find_secrets(docs: DataFrame, id_col: str = "doc_id", text: str = "text", rules: tuple[Rule, ...] = RULES) -> DataFrame:
    """``id_col`` and ``spans`` (kind, start, end) for each row of ``docs``; null and empty texts have none.

    For each kind matches are leftmost and don't overlap; different kinds may. Other input columns are not used.
    """

    def run(batches) -> Iterator[pa.RecordBatch]:
        scanner = Scanner(rules)
        kinds = [x.kind for x in rules]
        shape = pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int32()), ("end", pa.int32())]))
        for batch in batches:
            for part in slices(batch, "text"):
                spans = [[{"kind": kinds[k], "start": a, "end": b} for a, k, b in x] for x in scanner.spans(part.column("text"))]
                yield pa.RecordBatch.from_arrays([part.column("id"), pa.array(spans, shape)], names=[id_col, "spans"])

    schema = docs.select(id_col, F.lit(None).cast("array<struct<kind:string,start:int,end:int>>").alias("spans")).schema
    return docs.select(F.col(id_col).alias("id"), F.col(text).alias("text")).mapInArrow(run, schema)


def mask_secrets(docs: DataFrame, text: str = "text", rules: tuple[Rule, ...] = RULES) -> DataFrame:
    """``docs`` with each secret replaced by its kind in brackets; overlapping ones by that of the first.

    All rows and columns stay; texts without secrets, nulls among them, stay as they are.
    """
    columns = docs.columns

    def masked(value: str, spans: list[tuple[int, int, int]]) -> str:
        parts, done = [], 0
        for start, k, end in spans:
            if start >= done:
                parts += [value[done:start], f"[{rules[k].kind}]"]
            done = max(done, end)
        return "".join([*parts, value[done:]])

    def run(batches) -> Iterator[pa.RecordBatch]:
        scanner = Scanner(rules)
        for batch in batches:
            for part in slices(batch, text):
                spans, old = scanner.spans(part.column(text)), part.column(text)
                if any(spans):
                    new = pa.array([masked(x, s) if s else x for x, s in zip(old.to_pylist(), spans, strict=True)], old.type)
                    part = part.set_column(columns.index(text), text, new)
                yield part

    return docs.mapInArrow(run, docs.schema)

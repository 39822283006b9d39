"""Toxicity from a lexicon that also matches misspelled terms, weighed by the context of each match.

The terms form a trie. Levenshtein automata for all of them are intersected with it into one table of transitions, which
reads the words of a whole batch letter by letter. A term is a stem: endings may follow it. Each kind of
match (term, exact or misspelled, in quotation marks or not) has a weight: the share of toxic texts among the labelled texts
that hold it.
"""

from __future__ import annotations

import re
import sys
import unicodedata
from collections import Counter
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from telemetra.llm.near_text import NearText, near_duplicates
from telemetra.llm.tables import save
from telemetra.llm.words import slices

#: Insults that count before any labelled text is seen.
SEED_TERMS = (
    "idiot", "moron", "stupid", "loser", "clown", "trash", "scum", "pathetic", "worthless", "disgusting", "imbecile", "bastard",
    "asshole", "bitch", "retard", "dumbass", "dummkopf", "arschloch", "abschaum", "imbécile", "connard", "salaud", "idiota", "estúpido",
    "cabrón", "gilipollas",
)
QUOTES = '"“”„«»‹›'
MASKS = "0123456789*@$!#%+|~^€"
WINDOW = 60

#: Kind of each code point: a sign between words, one that may hide a letter, a letter or its accent, or a letter of a script without spaces between words.
BETWEEN, MASK, LETTER, UNSPACED = range(4)
KIND = np.array([LETTER if unicodedata.category(c)[0] in "LM" else MASK if c in MASKS else BETWEEN for c in map(chr, range(sys.maxunicode + 1))], np.uint8)
for first, last in ((0xE00, 0xEFF), (0x1000, 0x109F), (0x1780, 0x17FF), (0x3040, 0x30FF), (0x3400, 0x9FFF), (0xF900, 0xFAFF), (0x20000, 0x3FFFF)):
    KIND[first : last + 1][KIND[first : last + 1] == LETTER] = UNSPACED


class Automaton(NamedTuple):
    """``step[state, letter]`` is the next state (0: no match can follow); ``hit[state]`` is ``2 * term + misspelled`` or -1.

    ``letter`` has a code for each letter of the terms by its code point, and 0 for all other signs; so has its last place, for all behind it."""

    letter: np.ndarray
    step: np.ndarray
    hit: np.ndarray
    final: np.ndarray


class ToxicityModel(NamedTuple):
    """Terms, their automaton, and ``weight[2 * term + misspelled, quoted]``."""

    terms: tuple[str, ...]
    automaton: Automaton
    weight: np.ndarray


def build_automaton(terms: tuple[str, ...], least_to_misspell: int = 5) -> Automaton:
    """One deterministic automaton for all stems, with one edit allowed behind the first letter of those long enough."""
    children: list[dict[str, int]] = [{}]
    ends: dict[int, int] = {}
    longest = [0]
    for k, term in enumerate(terms):
        node = 0
        for c in term:
            if c not in children[node]:
                children[node][c] = len(children)
                children.append({})
                longest.append(0)
            node = children[node][c]
            longest[node] = max(longest[node], len(term))
        ends[node] = k

    def after(place: tuple[int, int], c: str) -> set[tuple[int, int]]:
        node, edits = place
        if node < 0:
            return {place}
        out = {(children[node][c], edits)} if c in children[node] else set()
        if node and not edits and longest[node] >= least_to_misspell:
            out.add((node, 1))
            for x in children[node].values():
                out.add((x, 1))
                if c in children[x]:
                    out.add((children[x][c], 1))
        return out

    def settle(places: set[tuple[int, int]]) -> frozenset[tuple[int, int]]:
        """Matched stems become ``(-1 - term, edits)``; a match without edits ends the search."""
        done = {(-1 - ends[n], e) for n, e in places if n in ends and (not e or len(terms[ends[n]]) >= least_to_misspell)}
        done |= {x for x in places if x[0] < 0}
        exact = [x for x in done if not x[1]]
        return frozenset({max(exact)} if exact else ({max(done)} if done else set()) | {x for x in places if x[0] >= 0})

    alphabet = sorted({c for t in terms for c in t})
    letter = np.zeros(max(map(ord, alphabet), default=0) + 2, np.int32)
    for k, c in enumerate(alphabet):
        letter[ord(c)] = k + 1
    start = frozenset({(0, 0)})
    number, queue, step = {frozenset(): 0, start: 1}, [start], [[0] * (len(alphabet) + 1)]
    for now in queue:
        row = []
        for c in ["\0", *alphabet]:
            then = settle({y for x in now for y in after(x, c)})
            if then not in number:
                number[then] = len(number)
                queue.append(then)
            row.append(number[then])
        step.append(row)
    hit, final = np.full(len(number), -1), np.zeros(len(number), bool)
    final[0] = True
    for places, k in number.items():
        found = [(e, -1 - n) for n, e in places if n < 0]
        # a stem whose last letter is missing counts as misspelled
        found += [(1, ends[x]) for n, e in places if n > 0 and not e for x in children[n].values()
                  if x in ends and len(terms[ends[x]]) >= least_to_misspell]
        if found:
            edits, term = min(found)
            hit[k] = 2 * term + edits
            final[k] = not edits
    return Automaton(letter, np.array(step, np.int32), hit, final)


def find_terms(text: pa.Array, automaton: Automaton) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """For each match: number of the text, number of the match's kind, and whether it stands between quotation marks.

    A digit or symbol of :data:`MASKS` directly before a letter may stand for one letter of the word. Nobody does that by
    accident, so such a match is of the same kind as the term itself.
    """
    texts = [(x or "").lower() for x in text.to_pylist()]
    flat = np.frombuffer(" ".join([*texts, ""]).encode("utf-32-le", "surrogatepass"), np.uint32)
    offsets = np.cumsum([0, *(len(x) + 1 for x in texts)])
    kind = KIND[flat]
    inside = kind >= LETTER
    starts = np.flatnonzero((inside & ~np.concatenate([[False], inside[:-1]])) | (kind == UNSPACED))
    inside[:-1] |= (kind[:-1] == MASK) & inside[1:]
    codes = automaton.letter[np.minimum(flat, len(automaton.letter) - 1)]
    state = np.ones(len(starts), np.int32)
    going, at, end = np.arange(len(starts)), starts, starts.copy()
    while len(going):
        end[going] = at
        state[going] = automaton.step[state[going], codes[at]]
        more = ~automaton.final[state[going]] & inside[at + 1]
        going, at = going[more], at[more] + 1
    found = np.flatnonzero(automaton.hit[state] >= 0)
    where, marks = starts[found], np.flatnonzero(np.isin(flat, [ord(c) for c in QUOTES]))
    text_of = np.searchsorted(offsets, where, side="right") - 1

    def marked(low: np.ndarray, high: np.ndarray) -> np.ndarray:
        low, high = np.maximum(low, offsets[text_of]), np.minimum(high, offsets[text_of + 1])
        return np.searchsorted(marks, high) > np.searchsorted(marks, low)

    masks = np.flatnonzero(kind == MASK)
    masked = np.searchsorted(masks, end[found], side="right") > np.searchsorted(masks, where)
    kinds = automaton.hit[state[found]]
    return text_of, np.where(masked, kinds & ~1, kinds), marked(where - WINDOW, where) & marked(where, where + WINDOW)


def _stems(text: str) -> set[str]:
    """Beginnings of 4 to 12 letters of all words; in scripts without spaces, 2 to 6 letters from any place."""
    text = text.lower()
    kind = KIND[np.frombuffer(text.encode("utf-32-le", "surrogatepass"), np.uint32)]
    edges = np.flatnonzero(np.diff(kind >= LETTER, prepend=False, append=False)).tolist()
    words = {text[a:b] for a, b in zip(edges[::2], edges[1::2], strict=True)}
    found = {w[:n] for w in words for n in range(4, min(len(w), 12) + 1)}
    if (kind == UNSPACED).any():
        found |= {w[i : i + n] for w in words for i, c in enumerate(w) if KIND[ord(c)] == UNSPACED for n in range(2, min(len(w) - i, 6) + 1)}
    return found


def _stem_counts(sample: DataFrame) -> DataFrame:
    """``stem`` and how many toxic and clean texts hold a word that begins with it."""

    def run(batches):
        for batch in batches:
            counts = (Counter(), Counter())
            for text, toxic in zip(batch.column("text").to_pylist(), batch.column("toxic").to_pylist(), strict=True):
                counts[toxic].update(_stems(text or ""))
            stems = list(counts[0] | counts[1])
            yield pa.RecordBatch.from_arrays([pa.array(stems, pa.string()), *(pa.array([c[x] for x in stems], pa.int64()) for c in reversed(counts))],
                                             names=["stem", "toxic", "clean"])

    return sample.mapInArrow(run, "stem string, toxic long, clean long").groupBy("stem").agg(F.sum("toxic").alias("toxic"), F.sum("clean").alias("clean"))


def learn_terms(sample: DataFrame, least_evidence: float = 25.0) -> list[str]:
    """Stems that mark the toxic texts of ``sample``: hardly ever in clean texts, and with a log-likelihood ratio that no chance
    finding among all stems reaches. Near-duplicates with the same label count once, so copies are no evidence."""
    numbered = save(sample.withColumn("number", F.monotonically_increasing_id()), "numbered-texts")
    # a sign at the end of each word of toxic texts keeps them apart from clean ones
    apart = numbered.select("number", F.when(F.col("toxic") == 1, F.regexp_replace("text", r"\s+|$", "+ ")).otherwise(F.col("text")).alias("text"))
    distinct = near_duplicates(apart, "number", how=NearText(width=3, percent=50)).where("kept").select("number")
    sample = save(numbered.join(distinct, "number").select("text", "toxic"), "distinct-texts")
    size = {r["toxic"]: r["count"] for r in sample.groupBy("toxic").count().collect()}
    toxic, clean = size.get(1, 0), size.get(0, 0)
    if not toxic or not clean:
        return []
    share = toxic / max(toxic + clean, 1)
    both = F.col("toxic") + F.col("clean")
    evidence = 2 * (F.col("toxic") * F.log(F.col("toxic") / (both * share)) + F.when(F.col("clean") > 0, F.col("clean") * F.log(F.col("clean") / (both * (1 - share)))).otherwise(0))
    found = _stem_counts(sample).where((F.col("toxic") > 0) & (F.col("clean") * toxic * 20 <= F.col("toxic") * clean)).withColumn("evidence", evidence)
    rows = found.where(F.col("evidence") >= least_evidence).orderBy(F.desc("evidence"), F.desc(F.length("stem")), "stem").collect()
    terms: dict[str, None] = {}
    begun: set[str] = set()
    for stem in (r["stem"] for r in rows):
        if stem not in begun and not any(stem[:n] in terms for n in range(1, len(stem))):
            terms[stem] = None
            begun.update(stem[:n] for n in range(1, len(stem) + 1))
    return list(terms)


def fit_toxicity(docs: DataFrame, labels: DataFrame, id_col: str = "doc_id", text: str = "text", sample_rows: int = 4000) -> ToxicityModel:
    """Learn terms and weights from ``docs`` whose id has a ``toxic`` of 0 or 1 in ``labels``.

    At most ``sample_rows`` texts of each label are used, chosen by a hash of their id; the weights allow for how many there are.
    Only their texts leave the scan. Without labelled texts the seed terms have their first weights.
    """
    ids = labels.where(F.col("toxic").isin(0, 1) & F.col(id_col).isNotNull()).select(F.col(id_col).alias("picked"), F.col("toxic").cast("int").alias("toxic"))
    total = {r["toxic"]: r["n"] for r in ids.groupBy("toxic").agg(F.count(F.lit(1)).alias("n")).collect()}
    chosen = [ids.where(F.col("toxic") == k).orderBy(F.xxhash64("picked"), "picked").limit(sample_rows) for k in (0, 1)]
    picked = save(chosen[0].unionByName(chosen[1]), "sample-ids")
    texts = docs.select(F.col(id_col).alias("id"), F.col(text).alias("text"))
    sample = save(texts.join(F.broadcast(picked), F.col("id") == F.col("picked")).select("text", "toxic"), "toxicity-sample")
    used = {k: min(total.get(k, 0), sample_rows) for k in (0, 1)}
    learned = learn_terms(sample)
    terms = tuple(learned + [t for t in SEED_TERMS if not any(t.startswith(x) or x.startswith(t) for x in learned)])
    automaton = build_automaton(terms)

    def count(batches):
        for batch in batches:
            counts: Counter = Counter()
            for part in slices(batch, "text"):
                text_of, kind, quoted = find_terms(part.column("text"), automaton)
                toxic = part.column("toxic").to_pylist()
                counts.update((k, q, toxic[t]) for t, k, q in set(zip(text_of.tolist(), kind.tolist(), quoted.tolist(), strict=True)))
            rows = [(*k, n) for k, n in counts.items()]
            yield pa.RecordBatch.from_pydict({c: [r[i] for r in rows] for i, c in enumerate(("kind", "quoted", "toxic", "n"))},
                                             pa.schema([("kind", pa.int64()), ("quoted", pa.bool_()), ("toxic", pa.int64()), ("n", pa.int64())]))

    seen = np.zeros((2 * len(terms), 2, 2))
    for r in sample.mapInArrow(count, "kind long, quoted boolean, toxic long, n long").groupBy("kind", "quoted", "toxic").agg(F.sum("n").alias("n")).collect():
        seen[r["kind"], int(r["quoted"]), r["toxic"]] = r["n"] * total[r["toxic"]] / used[r["toxic"]]
    # a misspelling that the sample lacks weighs as much as those of all terms together
    misspelled = seen[1::2].sum(0)
    pooled = (misspelled[:, 1] + 2 * np.array([0.6, 0.2])) / (misspelled.sum(1) + 2)
    prior = np.tile([[0.9, 0.4], pooled], (len(terms), 1))
    return ToxicityModel(terms, automaton, (seen[:, :, 1] + 2 * prior) / (seen.sum(2) + 2))


def _score(text: pa.Array, model: ToxicityModel) -> np.ndarray:
    text_of, kind, quoted = find_terms(text, model.automaton)
    weight = model.weight[kind, quoted.astype(int)]
    strong = weight >= 0.5
    doubt, weak = np.zeros(len(text)), np.zeros(len(text))
    np.add.at(doubt, text_of[strong], np.log1p(-np.minimum(weight[strong], 0.999999)))
    np.maximum.at(weak, text_of[~strong], weight[~strong])
    return np.maximum(-np.expm1(doubt), weak)


def score_toxicity(docs: DataFrame, model: ToxicityModel, id_col: str = "doc_id", text: str = "text") -> DataFrame:
    """``id_col`` and ``score`` (0 to 1) for every whole text; texts without any match, empty and null ones too, score 0.

    Matches that speak for toxicity add up as independent evidence; of the others the strongest counts. Other columns are not used.
    """

    def run(batches):
        for batch in batches:
            for part in slices(batch, "text", 1 << 20):
                yield pa.RecordBatch.from_arrays([part.column("id"), pa.array(_score(part.column("text"), model))], names=[id_col, "score"])

    return docs.select(F.col(id_col).alias("id"), F.col(text).alias("text")).mapInArrow(run, docs.select(id_col).schema.add("score", "double"))

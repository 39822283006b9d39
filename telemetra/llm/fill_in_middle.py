"""Fill-in-the-middle training texts: prefix, middle and suffix change places, with a marker before each.

The texts of a batch lie in one buffer. Two cuts split each text in three pieces; every piece moves by a fixed
displacement. Writing each change of displacement where its piece begins and summing up gives every byte of the buffer its
shift, so one scatter builds all outputs. Restoring finds the markers and gathers the bytes by the inverse shifts.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from telemetra.llm.words import flat_text, slices

PREFIX, SUFFIX, MIDDLE = "<P>", "<S>", "<M>"
SIZE = 3
ADDED = ["n_chars_cut", "form", "prefix_chars", "middle_chars"]


def _draw(seed: int, id_col: str, number: int) -> Column:
    """The ``number``-th 32-bit integer of the hash of the seed and a row's id (a null id counts as empty)."""
    digest = F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(F.col(id_col).cast("string"), F.lit(""))), 256)
    return F.conv(F.substring(digest, 8 * number + 1, 8), 16, 10).cast("long")


def _places(begins: np.ndarray, shifts: np.ndarray, size: int) -> np.ndarray:
    """Where each of ``size`` bytes goes: pieces begin at ``begins`` (ascending) and move by ``shifts``."""
    change = np.zeros(size + 1, np.int64)
    np.add.at(change, begins, np.diff(shifts, prepend=0))
    return np.cumsum(change[:-1]) + np.arange(size)


def _strings(flat: np.ndarray, offsets: np.ndarray) -> pa.Array:
    buffers = [None, pa.py_buffer(offsets.astype(np.int32)), pa.py_buffer(flat)]
    return pa.Array.from_buffers(pa.string(), len(offsets) - 1, buffers)


def rearranged(text: pa.Array, form: np.ndarray, prefix: np.ndarray, middle: np.ndarray) -> pa.Array:
    """Each text in its ``form``, cut after ``prefix`` and then after ``middle`` code points."""
    flat, offsets = flat_text(text)
    cut, spm = form != "plain", form == "spm"
    chars = np.append(np.flatnonzero((flat & 0xC0) != 0x80), len(flat))
    first = np.searchsorted(chars, offsets[:-1])
    begin, end = offsets[:-1], offsets[1:]
    one = np.where(cut, chars[np.minimum(first + prefix, len(chars) - 1)], end)
    two = np.where(cut, chars[np.minimum(first + prefix + middle, len(chars) - 1)], end)

    new = np.concatenate([[0], np.cumsum(end - begin + 3 * SIZE * cut)])
    out = np.zeros(new[-1], np.uint8)
    at_prefix = new[:-1] + SIZE * cut + np.where(spm, SIZE + end - two, 0)
    at_suffix = new[:-1] + SIZE * cut + np.where(spm, 0, SIZE + one - begin)
    at_middle = new[:-1] + 3 * SIZE * cut + (one - begin) + (end - two)
    begins = np.stack([begin, one, two], 1).ravel()
    shifts = np.stack([at_prefix, at_middle, at_suffix], 1).ravel() - begins
    out[_places(begins, shifts, len(flat))] = flat
    for at, marker in ((at_prefix, PREFIX), (at_suffix, SUFFIX), (at_middle, MIDDLE)):
        out[at[cut, None] - SIZE + np.arange(SIZE)] = np.frombuffer(marker.encode(), np.uint8)
    return _strings(out, new)


def restored(text: pa.Array, form: np.ndarray) -> pa.Array:
    """The texts from which :func:`rearranged` made ``text``."""
    flat, offsets = flat_text(text)
    cut, spm = form != "plain", form == "spm"
    begin, end = offsets[:-1], offsets[1:]
    found = np.tile(end, (3, 1))
    for k, marker in enumerate((PREFIX, MIDDLE, SUFFIX)):
        code = np.frombuffer(marker.encode(), np.uint8)
        at = np.flatnonzero((flat[:-2] == code[0]) & (flat[1:-1] == code[1]) & (flat[2:] == code[2]))
        row = np.searchsorted(offsets, at, side="right") - 1
        fits = cut[row] & (at + SIZE <= end[row])
        if not np.array_equal(row[fits], np.flatnonzero(cut)):
            raise ValueError(f"a rearranged text must hold {marker} exactly once")
        found[k, cut] = at[fits] + SIZE
    at_prefix, at_middle, at_suffix = np.where(cut, found[0], begin), found[1], found[2]
    prefix = np.where(cut, np.where(spm, at_middle, at_suffix) - SIZE, end) - at_prefix
    middle = end - at_middle

    new = np.concatenate([[0], np.cumsum(end - begin - 3 * SIZE * cut)])
    begins = np.stack([new[:-1], new[:-1] + prefix, new[:-1] + prefix + middle], 1).ravel()
    shifts = np.stack([at_prefix, at_middle, at_suffix], 1).ravel() - begins
    return _strings(flat[_places(begins, shifts, int(new[-1]))], new)


def _mapped(docs: DataFrame, text: str, into: str, how) -> DataFrame:
    """``docs`` with column ``into`` = ``how(batch)``, added last if it is new."""
    columns = docs.columns

    def run(batches) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch, text):
                new = how(part)
                yield part.set_column(columns.index(into), into, new) if into in columns else part.append_column(into, new)

    fields = [StructField(f.name, StringType()) if f.name == into else f for f in docs.schema.fields]
    return docs.mapInArrow(run, StructType(fields if into in columns else [*fields, StructField(into, StringType())]))


def fill_in_middle(docs: DataFrame, id_col: str = "doc_id", text: str = "text", seed: int = 1,
                   percent: int = 90, suffix_first: int = 20) -> DataFrame:
    """``docs`` with ``text`` rearranged, and ``n_chars_cut``, ``form``, ``prefix_chars``, ``middle_chars``.

    ``percent`` of the texts are cut at two random places: into ``<P>prefix<S>suffix<M>middle`` (form ``psm``), or for
    ``suffix_first`` percent of them ``<S>suffix<P>prefix<M>middle`` (``spm``). The others, empty texts and texts that hold a
    marker themselves stay as they are (``plain``, with null cuts). The draw depends on the seed and the id alone, so
    repeated rows get equal results. A null text counts as empty. ``n_chars_cut`` counts the code points of the
    original text. Input columns with the names of added ones are replaced; all others stay.
    """
    base = docs.drop(*ADDED).withColumn(text, F.coalesce(text, F.lit("")))
    n = F.char_length(text).cast("long")
    one, two = (F.pmod(_draw(seed, id_col, k), F.col("n_chars_cut") + 1) for k in (0, 1))
    marked = F.contains(F.col(text), F.lit(PREFIX)) | F.contains(F.col(text), F.lit(SUFFIX)) | F.contains(F.col(text), F.lit(MIDDLE))
    form = (F.when((F.col("n_chars_cut") == 0) | marked | (_draw(seed, id_col, 2) % 100 >= percent), "plain")
            .when(_draw(seed, id_col, 3) % 100 < suffix_first, "spm").otherwise("psm"))
    cut = F.col("form") != "plain"
    drawn = base.withColumn("n_chars_cut", n).withColumn("form", form)
    drawn = drawn.withColumn("prefix_chars", F.when(cut, F.least(one, two))).withColumn("middle_chars", F.when(cut, F.abs(one - two)))

    def how(part: pa.RecordBatch) -> pa.Array:
        cuts = [part.column(c).fill_null(0).to_numpy(zero_copy_only=False) for c in ("prefix_chars", "middle_chars")]
        return rearranged(part.column(text), part.column("form").to_numpy(zero_copy_only=False), *cuts)

    return _mapped(drawn, text, text, how)


def restore_texts(docs: DataFrame, text: str = "text", form: str = "form", into: str = "restored") -> DataFrame:
    """``docs`` with ``into``, the original of each rearranged ``text``; only the text and its ``form`` are used.

    A text of form ``psm`` or ``spm`` without exactly one marker of each kind is an error.
    """
    return _mapped(docs, text, into, lambda part: restored(part.column(text), part.column(form).to_numpy(zero_copy_only=False)))

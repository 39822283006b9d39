"""Quality rules whose cutoffs follow the data: one quantile sketch per signal, language and source.

:func:`text_signals` measures every whole text. :func:`fit_cutoffs` summarises the signals of each
(language, source) in mergeable KLL sketches and turns their quantiles into cutoffs, blended with those of the
merged sketch of their language: the fewer documents a group has, the more its language counts. :func:`judge_quality` joins the cutoffs back and
gives each document its verdict.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from telemetra.llm.words import flat_text, shingles, slices, split_words

SYMBOL = np.zeros(256, dtype=bool)
SYMBOL[[ord(c) for c in "#*$%&|<>"]] = True

UPPER = np.zeros(256, dtype=bool)
UPPER[65:91] = True

SIGNALS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "n_lines", "n_upper", "n_exclaims")

#: Signal of a text, and how far its values may lie above their group's median before the text is
#: an outlier: ``spreads`` times the distance from the 10 % quantile up to the median, at least ``floor``. Outliers lie
#: above the median, so even a third of them in a group hardly widens that distance. Most texts have no marks (:data:`MARKS`)
#: at all, so a group allows more of them by the share of its texts that have any, times the 10 % quantile of those.
ADAPTIVE = {
    "symbol_share": {"floor": 0.05, "spreads": 8.0},
    "dup_line_share": {"floor": 0.36, "spreads": 8.0},
    "repeat_share": {"floor": 0.35, "spreads": 8.0},
    "upper_share": {"floor": 0.02, "spreads": 16.0},
    "exclaim_share": {"floor": 0.05, "spreads": 8.0},
    "word_length": {"floor": 0.5, "spreads": 8.0},
}

MARKS = ("symbol_share", "dup_line_share", "repeat_share", "exclaim_share")


def _measure(text: pa.Array) -> list[np.ndarray]:
    flat, offsets = flat_text(text)
    words = split_words(flat, offsets)
    n_words = np.diff(words.offsets)

    def per_text(positions: np.ndarray) -> np.ndarray:
        return np.diff(np.searchsorted(positions, offsets))

    total = np.concatenate([[0], np.cumsum(words.ends - words.starts)])
    word_chars = np.diff(total[words.offsets]) - per_text(np.flatnonzero((flat & 0xC0) == 0x80))

    runs, where = shingles(words, 3)
    text_of = np.repeat(np.arange(len(n_words)), np.diff(where))
    order = np.lexsort((runs, text_of))
    same = (runs[order][1:] == runs[order][:-1]) & (text_of[order][1:] == text_of[order][:-1])
    again = np.zeros(len(runs), dtype=bool)
    again[order[1:][same]] = again[order[:-1][same]] = True
    first = (np.arange(len(runs)) - where[text_of] + words.offsets[text_of])[again]
    covered = np.zeros(len(words.starts), dtype=bool)
    for step in range(3):
        covered[first + step] = True
    n_repeat = np.diff(np.concatenate([[0], np.cumsum(covered)])[words.offsets])

    n_dup, n_lines = np.zeros(len(n_words), np.int64), np.zeros(len(n_words), np.int64)
    for i in range(len(n_words)):
        lines = [x for x in flat[offsets[i] : offsets[i + 1]].tobytes().split(b"\n") if x.strip()]
        n_lines[i], n_dup[i] = len(lines), len(lines) - len(set(lines))
    marks = [per_text(np.flatnonzero(x)) for x in (SYMBOL[flat], UPPER[flat], flat == ord("!"))]
    return [n_words, word_chars, marks[0], n_dup, n_repeat, n_lines, *marks[1:]]


def text_signals(docs: DataFrame, text: str = "text", with_text: bool = False) -> DataFrame:
    """``docs``, its text only if ``with_text``, and the counts of :data:`SIGNALS` for each whole text.

    Words are runs outside ASCII white space. ``word_chars`` counts code points in words,
    ``n_symbols`` the characters ``#*$%&|<>``, ``n_dup_lines`` the lines with a word that equal an
    earlier line, ``n_repeat_words`` the words inside a three-word window that occurs at least twice,
    ``n_upper`` the letters A-Z and ``n_exclaims`` the exclamation marks.
    A null or empty text counts 0 everywhere. Input columns named like a signal are replaced.
    """
    keep = [c for c in docs.columns if (with_text or c != text) and c not in SIGNALS]

    def measure(batches):
        for batch in batches:
            for part in slices(batch, text):
                counts = [pa.array(x, pa.int64()) for x in _measure(part.column(text))]
                yield pa.RecordBatch.from_arrays([*(part.column(c) for c in keep), *counts], names=[*keep, *SIGNALS])

    schema = docs.select(*keep).schema
    for name in SIGNALS:
        schema = schema.add(name, "long")
    return docs.select(*keep, *([] if with_text else [text])).mapInArrow(measure, schema)


def _shares() -> dict[str, Column]:
    words, chars = F.greatest("n_words", F.lit(1)), F.greatest("word_chars", F.lit(1))
    return {
        "symbol_share": F.col("n_symbols") / chars,
        "dup_line_share": F.col("n_dup_lines") / F.greatest("n_lines", F.lit(1)),
        "repeat_share": F.col("n_repeat_words") / words,
        "upper_share": F.col("n_upper") / chars,
        "exclaim_share": F.col("n_exclaims") / chars,
        "word_length": F.col("word_chars") / words,
    }


def fit_cutoffs(signals: DataFrame, prior_rows: int = 200) -> DataFrame:
    """Upper cutoffs ``max_<signal>`` for each (lang, source), nulls being a group of their own.

    The cutoffs of a group of ``n`` documents weigh ``n / (n + prior_rows)``, those of its whole language
    the rest, so a rare source is not judged by a handful of its own rows.
    """
    shares = {k: v.cast("double") for k, v in _shares().items()}
    valued = signals.select("lang", "source", *(v.alias(k) for k, v in shares.items()))
    marked = {k: F.when(F.col(k) > 0, F.col(k)) for k in MARKS}
    own = valued.groupBy("lang", "source").agg(
        F.count(F.lit(1)).alias("n"), *(F.kll_sketch_agg_double(k).alias(k) for k in shares),
        *(F.kll_sketch_agg_double(v).alias(f"some_{k}") for k, v in marked.items()), *(F.count(v).alias(f"n_{k}") for k, v in marked.items()))
    whole = own.groupBy(F.col("lang").alias("of_lang")).agg(
        F.sum("n").alias("all_n"), *(F.kll_merge_agg_double(k).alias(f"all_{k}") for k in shares),
        *(F.kll_merge_agg_double(f"some_{k}").alias(f"all_some_{k}") for k in marked), *(F.sum(f"n_{k}").alias(f"all_n_{k}") for k in marked))

    def cutoff(k: str, of: str) -> Column:
        lower, half = (F.kll_sketch_get_quantile_double(f"{of}{k}", F.lit(q)) for q in (0.1, 0.5))
        usual = half + F.greatest(F.lit(ADAPTIVE[k]["floor"]), (half - lower) * ADAPTIVE[k]["spreads"])
        if k not in MARKS:
            return usual
        some = F.kll_sketch_get_quantile_double(f"{of}some_{k}", F.lit(0.1))
        return usual + F.when(F.col(f"{of}n_{k}") > 0, some * F.col(f"{of}n_{k}") / F.col(f"{of}n")).otherwise(0.0)

    weight = F.col("n") / (F.col("n") + prior_rows)
    both = own.join(whole, F.col("lang").eqNullSafe(F.col("of_lang")))
    return both.select("lang", "source", *((weight * cutoff(k, "") + (1 - weight) * cutoff(k, "all_")).alias(f"max_{k}") for k in shares))


def judge_quality(signals: DataFrame, cutoffs: DataFrame, min_words: int = 50, max_repeat_percent: int = 50) -> DataFrame:
    """``signals`` with ``base_failed``, ``failed_rules`` (names) and ``kept``.

    ``base_failed``: fewer than ``min_words`` words, or more than ``max_repeat_percent`` percent of them
    repeated. ``kept`` also asks that no signal lies above the cutoff of the document's group.
    Input columns with the names of added ones are replaced.
    """
    signals = signals.drop("base_failed", "failed_rules", "kept")
    limits = cutoffs.withColumnsRenamed({"lang": "of_lang", "source": "of_source"})
    joined = signals.join(limits, F.col("lang").eqNullSafe(F.col("of_lang"))
                          & F.col("source").eqNullSafe(F.col("of_source")), "left")
    failed = F.filter(F.array(*(F.when(v > F.col(f"max_{k}"), F.lit(k)) for k, v in _shares().items())), lambda x: x.isNotNull())
    base = (F.col("n_words") < min_words) | (100 * F.col("n_repeat_words") > max_repeat_percent * F.col("n_words"))
    judged = joined.withColumns({"base_failed": base, "failed_rules": failed})
    return judged.withColumn("kept", ~F.col("base_failed") & (F.size("failed_rules") == 0)).select(
        *signals.columns, "base_failed", "failed_rules", "kept")

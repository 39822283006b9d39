import os
import sys
import tempfile
from pathlib import Path

import pytest
from pyspark.sql import SparkSession

ROOT = str(Path(__file__).resolve().parents[2])
sys.path.insert(0, ROOT)
# Python workers import the package by this path
os.environ["PYTHONPATH"] = os.pathsep.join(x for x in (ROOT, os.environ.get("PYTHONPATH")) if x)


@pytest.fixture(scope="session")
def spark():
    s = (SparkSession.builder.master("local[4]").config("spark.ui.enabled", "false")
         .config("spark.ui.showConsoleProgress", "false").config("spark.sql.session.timeZone", "UTC")
         .config("spark.sql.shuffle.partitions", "6").config("spark.checkpoint.dir", tempfile.mkdtemp(prefix="llm-tests-"))
         .getOrCreate())
    s.sparkContext.setLogLevel("ERROR")
    return s


@pytest.fixture(scope="session")
def small():
    """The smaller table folder."""
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")


DOCS = "doc_id long, text string, lang string, source string, n_chars long"


@pytest.fixture(scope="session")
def odd_docs(spark):
    """Made-up documents: nulls in any column, empty, blank and very long texts, ties, repeated rows and a clashing extra column."""
    words = " ".join(f"word{i % 977}x{i}" for i in range(30_000))
    rows = [
        (1, None, "en", "a", None), (2, "", "en", None, 0), (3, " \t\n\r\x0b\x0c ", None, None, 7), (4, "one two", "en", "a", 7),
        (5, "one two", "en", "a", 7), (5, "one two", "en", "a", 7), (None, "one two three", "en", "a", None), (None, None, None, None, None),
        (6, words, "en", "a", len(words)), (7, words + " end", "en", "a", len(words) + 4), (8, "ONE\u00a0Two\u3000three é😀", "fr", "b", 3),
        (9, "x" * 100_000, "en", "b", 100_000),
    ]
    return spark.createDataFrame([(*r, "spare") for r in rows], DOCS + ", id string")

"""URL filter: host and path rules first, then a logistic regression on hashed character n-grams."""

from __future__ import annotations

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import HashingTF
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

#: Host, path and verdict. A rule fits its host and all subdomains if the path of the URL starts with its own.
RULES = (
    ("com", "/", "allow"),
    ("example.com", "/en/", "block"),
    ("www.example.com", "/en/", "allow"),
    ("net", "/es/", "block"),
    ("net", "/fr/", "block"),
)

#: Labelled host names for training: those of unwanted sites, and of ordinary ones.
UNWANTED = (
    "spam-mails", "link-farm", "adult-videos", "xxx-cams", "casino-royal", "online-casino",
    "poker-win", "sports-bets", "bets-online", "diet-pills", "pills-shop", "cheap-meds", 
    "ads-server", "click-track", "track-pixel", "free-prizes", "win-cash", "payday-loans", "cheap-replica", "free-cracks",
)
ORDINARY = (
    "city-library", "open-data", "physics", "history-notes", "garden", "weather", "museum", "university", "school", "cooking",
    "recipes", "travel-notes", "rail-times", "local-news", "science", "mathematics", "python-docs", "linux-help", "music-theory",
    "film-reviews", "bookshop", "health-service", "council", "parliament", "astronomy", "biology", "birdwatch", "chess-club",
    "cycling", "hiking", "photo-tips", "language-lab", "dictionary", "encyclopedia", "archive", "journal", "press", "orchestra",
    "theatre", "football-club", "maps", "translation", "research", "institute", "foundation", "community", "forum", "engineering",
    "thesis", "notation", "station", "other", "there", "shire", "harbour", "riverside",
)

#: Labelled paths: those of unwanted pages, whatever their host, and of ordinary ones.
UNWANTED_PATHS = (
    "/casino-bonus-codes/", "/online-casino/slots.html", "/free-spins-bonus", "/poker/free-chips/", "/sports-betting-tips/", "/bets/best-odds.html",
    "/buy-pills-online/", "/cheap-meds/order.html", "/viagra-without-prescription", "/xxx-videos/", "/adult/cams.html", "/free-porn/",
    "/payday-loans/apply", "/win-free-cash/", "/replica-watches/", "/cracked-software/keygen.html", "/click/track.php", "/ads/banner-server/",
)
ORDINARY_PATHS = (
    "/", "/about.html", "/docs/install.html", "/news/council-meeting/", "/recipes/bread", "/free-software/licence.html", "/walks/river/", "/opening-hours",
    "/articles/history-of-maps/", "/events/concert.html", "/research/papers/", "/contact/", "/blog/garden-in-spring", "/courses/physics/", "/wiki/Astronomy",
    "/library/online-catalogue/", "/forum/thread.html", "/download/manual.pdf",
)


def host_of(url: str) -> Column:
    """From after the first ``://`` to ``/``, ``?``, ``#`` or the end, A-Z in lower case; empty without ``://`` or for null."""
    found = F.regexp_extract(F.coalesce(F.col(url), F.lit("")), r"(?s)^.*?://([^/?#]*)", 1)
    return F.translate(found, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def path_of(url: str) -> Column:
    """From the end of the host to ``?``, ``#`` or the end."""
    return F.regexp_extract(F.coalesce(F.col(url), F.lit("")), r"(?s)^.*?://[^/?#]*([^?#]*)", 1)


def rule_for(host: str, path: str, rules: tuple[tuple[str, str, str], ...] = RULES) -> Column:
    """``rule`` and ``verdict`` of the longest rule that fits, else null."""
    by_length = sorted(rules, key=lambda r: (-len(r[0] + r[1]), r))
    fitting = [F.when(((F.col(host) == h) | F.col(host).endswith(f".{h}")) & F.col(path).startswith(p),
                      F.struct(F.lit(h + p).alias("rule"), F.lit(v).alias("verdict"))) for h, p, v in by_length]
    return F.coalesce(*fitting, F.lit(None).cast("struct<rule:string,verdict:string>"))


def character_grams(host: str, path: str, sizes: tuple[int, ...] = (3, 4, 5)) -> Column:
    """Distinct character n-grams of host and path, marked with where they come from."""

    def grams(text: Column, mark: str, n: int) -> Column:
        last = F.length(text) - n + 1
        starts = F.when(last > 0, F.sequence(F.lit(1), last)).otherwise(F.array().cast("array<int>"))
        return F.transform(starts, lambda i: F.concat(F.lit(mark), F.substring(text, i, F.lit(n))))

    parts = [grams(F.col(c), m, n) for c, m in ((host, "h:"), (path, "p:")) for n in sizes]
    return F.array_distinct(F.flatten(F.array(*parts)))


def labelled_urls(spark: SparkSession) -> DataFrame:
    """``host``, ``path`` and ``label`` (1: unwanted) of the built-in table: each name under common forms of host and path, and ordinary hosts with telling paths."""
    forms = (("", "org", "/en/1042"), ("www.", "net", "/de/77.html"), ("blog.", "com", "/fr/8/"), ("m.", "org", "/es/315"))
    rows = [(f"{before}{name}.example.{top}", path, label) for label, names in ((1.0, UNWANTED), (0.0, ORDINARY))
            for name in names for before, top, path in forms]
    for i, name in enumerate(ORDINARY):
        for label, paths in ((1.0, UNWANTED_PATHS), (0.0, ORDINARY_PATHS)):
            rows += [(f"{before}{name}.example.{top}", paths[(i + 5 * k) % len(paths)], label) for k, (before, top, _) in enumerate(forms[:2])]
    return spark.createDataFrame(rows, "host string, path string, label double")


def train(labelled: DataFrame, features: int = 1 << 14) -> PipelineModel:
    """Fit the regression on a small table of ``host``, ``path`` and ``label``."""
    steps = [HashingTF(inputCol="grams", outputCol="features", numFeatures=features, binary=True),
             LogisticRegression(regParam=0.001, maxIter=40, standardization=False)]
    return Pipeline(stages=steps).fit(labelled.coalesce(1).withColumn("grams", character_grams("host", "path")))


def judge_urls(pages: DataFrame, model: PipelineModel, id_col: str = "page_id", url: str = "url",
               rules: tuple[tuple[str, str, str], ...] = RULES, block_from: float = 0.5) -> DataFrame:
    """``id_col``, ``host``, ``path``, ``rule``, ``verdict`` and ``unwanted`` (0 to 1) for every row of ``pages``.

    The longest fitting rule decides, otherwise the score: ``block`` from ``block_from`` on. Nulls and texts without ``://`` have
    an empty host and path; no rule fits them and they are allowed, as nothing speaks against them. A path without a host is
    scored by itself. Other columns are not used.
    """
    parts = pages.select(F.col(id_col), host_of(url).alias("host"), path_of(url).alias("path"))
    scored = model.transform(parts.withColumn("grams", character_grams("host", "path")))
    found = scored.withColumns({"_rule": rule_for("host", "path", rules), "unwanted": F.when((F.col("host") == "") & (F.col("path") == ""), 0.0).otherwise(
        vector_to_array("probability")[1])})
    own = F.when(F.col("unwanted") >= block_from, "block").otherwise("allow")
    return found.select(id_col, "host", "path", F.col("_rule.rule").alias("rule"), F.coalesce("_rule.verdict", own).alias("verdict"), "unwanted")

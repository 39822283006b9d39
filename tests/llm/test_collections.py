"""Operators on whole collections against brute force, exact round trips and held-out labels."""

import itertools
import os
import zlib
from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from corpus_pipeline import keep_good_texts, keep_one_of_each
from telemetra.llm import queries as Q
from telemetra.llm.components import components
from telemetra.llm.mixing import entropy, fit_exponent, mix_sources, repetition, weights_at
from telemetra.llm.near_vectors import near_vectors
from telemetra.llm.packing import batch_rows, best_bounds, encode_texts, pack_batches, padded_batches
from telemetra.llm.sharding import shard_of, shard_records
from telemetra.llm.tables import read
from telemetra.llm.token_files import read_token_files, sequence, write_token_files
from telemetra.llm.toxicity import build_automaton, find_terms, fit_toxicity, score_toxicity
from telemetra.llm.url_filter import ORDINARY, UNWANTED, host_of, judge_urls, labelled_urls, path_of, train


def roots(nodes, links):
    root = {n: n for n in nodes}

    def find(n):
        while root[n] != n:
            n = root[n]
        return n

    for a, b in links:
        a, b = sorted((find(a), find(b)))
        root[b] = a
    return {n: find(n) for n in nodes}


def test_components_of_chains_stars_and_random_links(spark):
    rng = np.random.default_rng(3)
    links = [(i, i + 1) for i in range(100, 160)] + [(5, x) for x in range(200, 260)] + [(7, 7), (9, None), (300, 299), (299, 300)]
    links += [tuple(map(int, x)) for x in rng.integers(1000, 1400, (250, 2))]
    found = {r["node"]: r["component"] for r in components(spark.createDataFrame(links, "a long, b long")).collect()}
    real = [(a, b) for a, b in links if b is not None and a != b]
    assert found == roots({n for x in real for n in x}, real)


def check_vectors(rows, found):
    fine = {i: np.array(v, float) for i, v in rows if i is not None and v is not None and None not in v and np.isfinite(np.array(v, float)).all() and any(v)}
    near = [(a, b) for a, b in itertools.combinations(fine, 2)
            if len(fine[a]) == len(fine[b]) and fine[a] @ fine[b] / np.linalg.norm(fine[a]) / np.linalg.norm(fine[b]) >= 0.95]
    count, of = Counter(x for p in near for x in p), roots(fine, near)
    assert {r["vec_id"]: (r["n_links"], r["component_id"]) for r in found if r["vec_id"] is not None} == {
        i: (count[i], of.get(i, i)) for i, _ in rows if i is not None}


@pytest.mark.parametrize("block", [7, 2048])
def test_near_vectors_match_all_pairs(spark, block):
    rng = np.random.default_rng(5)
    rows = [(i, [float(x) for x in rng.normal(size=4)]) for i in range(300)]
    rows += [(400 + i, rows[3][1]) for i in range(20)] + [(500, None), (501, [0.0] * 4), (502, [1.0, None, 0.0, 0.0]), (503, [1.0, float("nan"), 0.0, 0.0]),
             (504, [1.0, 2.0]), (505, []), (None, [1.0] * 4), (506, [1e300, 1e300, 0.0, 0.0]), (507, [1e-300, 1e-300, 0.0, 0.0]),
             (508, [1.0, 2.0]), (509, [2.0, 4.1]), (510, [2.0, -1.0]), (511, [3.0]), (512, [1.0]), (513, [-1.0])]
    table = spark.createDataFrame([(*r, "spare") for r in rows], "vec_id long, embedding array<double>, id string")
    found = near_vectors(table, block=block).collect()
    assert len(found) == len(rows)
    rows = [(i, [x * 1e-300 for x in v] if i == 506 else [x * 1e300 for x in v] if i == 507 else v) for i, v in rows]
    check_vectors(rows, found)
    assert near_vectors(table.limit(0)).count() == 0


def test_near_vectors_of_the_table(spark, small):
    rows = [(r["vec_id"], r["embedding"]) for r in read(spark, small, "embeddings").collect()]
    unit = {i: np.array(v, float) / np.linalg.norm(np.array(v, float)) for i, v in rows if v is not None}
    ids = list(unit)
    x = np.array([unit[i] for i in ids])
    near = x @ x.T >= 0.95
    found = {r["vec_id"]: r["n_links"] for r in Q.vector_classes(spark, small).collect()}
    assert found == {**{i: 0 for i, _ in rows}, **{i: int(n) - 1 for i, n in zip(ids, near.sum(1), strict=True)}}


def test_shards_are_a_whole_shuffle(spark, small):
    docs = {r["doc_id"]: r["text"].encode() if r["text"] is not None else b"" for r in read(spark, small, "documents").collect()}
    rows = Q.shuffled_shards(spark, small).collect()
    assert {r["doc_id"]: (r["size"], r["text_crc32"]) for r in rows} == {i: (len(t) + 1, zlib.crc32(t)) for i, t in docs.items()} and len(rows) == len(docs)
    slots = defaultdict(list)
    for r in rows:
        slots[r["shard"]].append((r["slot"], r["doc_id"]))
        assert r["grown_shard"] in (r["shard"], 16)
    assert set(slots) == set(range(16)) and all(sorted(s for s, _ in x) == list(range(len(x))) for x in slots.values())
    assert all([i for _, i in sorted(x)] != sorted(i for _, i in x) for x in slots.values())
    assert max(map(len, slots.values())) < 2 * len(docs) / 16


def test_shards_of_odd_rows(spark, odd_docs):
    written = shard_records(odd_docs, shards=3, bucket_bytes=1000)
    assert written.drop("slot", "shard").exceptAll(odd_docs).count() == 0 and written.count() == odd_docs.count()
    assert written.where(F.col("shard") != shard_of("doc_id", 3, 7)).count() == 0
    assert shard_records(odd_docs.limit(0)).count() == 0


def test_token_files_round_trip(spark, small, odd_docs):
    from tokenizers import Tokenizer

    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    tokenizer = Tokenizer.from_file(path)
    spaces = spark.createDataFrame([(1, "a  b \n c\td"), (2, " lead and trail "), (3, "don't  you'll\u2003wide \u00a0 x"), (4, "<|endoftext|> a"), (5, "a\x1c b \x1c")], "doc_id long, text string")
    for docs in (read(spark, small, "documents"), odd_docs.where("doc_id is not null").dropDuplicates(["doc_id"]), spaces):
        start, wanted = 0, []
        for r in docs.orderBy("doc_id").collect():
            ids = [*tokenizer.encode(r["text"] or "", add_special_tokens=False).ids, 2]
            wanted.append((r["doc_id"], start, len(ids), zlib.crc32(np.array(ids, "<u4").tobytes())))
            start += len(ids)
        with open(path, encoding="utf-8") as file:
            files = write_token_files(docs, file.read(), length=64)
        assert sorted(map(tuple, read_token_files(files).collect())) == wanted
    first = min(files.collect(), key=lambda r: r["part"])
    ids, real = sequence(first["file"], 0)
    assert len(ids) == len(real) == 64 and ids[real][:3].tolist() == tokenizer.encode("a  b \n c\td").ids[:3]


def test_token_files_of_no_and_of_null_ids(spark, odd_docs):
    with open(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"), encoding="utf-8") as file:
        tokenizer = file.read()
    assert read_token_files(write_token_files(odd_docs.limit(0), tokenizer)).count() == 0
    assert read_token_files(write_token_files(odd_docs, tokenizer)).count() == odd_docs.count()


def distances(a, b):
    """Edit distances between ``a`` and every beginning of ``b``."""
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        before, row = row, [i]
        for j, y in enumerate(b):
            row.append(min(before[j + 1] + 1, row[-1] + 1, before[j] + (x != y)))
    return row


def test_automaton_matches_edit_distance():
    import pyarrow as pa

    terms = ("idiot", "trash", "scum")
    rng = np.random.default_rng(1)
    words = ["".join(rng.choice(list("idotrashcume"), n)) for n in rng.integers(2, 9, 3000)]
    words += ["idiot", "idoit", "idiots", "idit", "idio", "iddiot", "idiit", "trsh", "scum", "scun", "scumbag", "thrash", "tash"]
    rows, kinds, _ = find_terms(pa.array(words), build_automaton(terms))
    found = dict(zip(rows.tolist(), kinds.tolist(), strict=True))
    for i, w in enumerate(words):
        exact = any(w.startswith(t) for t in terms)
        near = any(w[0] == t[0] and min(distances(t[1:], w[1:])) <= 1 for t in terms[:2])
        assert (i in found) == (exact or near), w
        assert not exact or found[i] % 2 == 0, w


def test_toxicity_on_held_out_labels(spark, small):
    labels = {r["doc_id"]: r["toxic"] for r in read(spark, small, "labels").collect()}
    rows = [r for r in Q.toxicity_scores(spark, small).collect()]
    assert len(rows) == read(spark, small, "documents").count()
    held = [(r["score"], labels[r["doc_id"]], r["predicted"]) for r in rows if r["held_out"] and r["doc_id"] in labels]
    assert sum(p == 1 for _, y, p in held if y == 0) == 0
    assert sum(p for _, y, p in held if y == 1) >= 0.6 * sum(y for _, y, _ in held)


def test_toxicity_context_and_odd_rows(spark, odd_docs):
    model = fit_toxicity(odd_docs, odd_docs.limit(0).select("doc_id", F.lit(1).alias("toxic")))
    assert score_toxicity(odd_docs, model).where("score = 0").count() == odd_docs.count()
    texts = ["you are an idiot", 'the report says "idiot" was heard', "you id1ot, you trsh and morron", "a fine day"]
    score = [r["score"] for r in score_toxicity(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string"), model).orderBy("doc_id").collect()]
    assert score[0] > 0.7 > score[1] > score[3] == 0 and score[2] > 0.7


def test_toxic_terms_after_any_sign_and_with_a_masked_letter(spark, odd_docs):
    model = fit_toxicity(odd_docs, odd_docs.limit(0).select("doc_id", F.lit(1).alias("toxic")))
    # Made up for the test
    toxic = ["he said \u201cidiot", "you\u2014idiot", "l\u2019imb\u00e9cile", "\U0001f600idiot", "wait\u2026idiot", "you id1ot", "a m0ron", "so st*pid"]
    clean = ["we lose.Then we win", "a lose-it case", "room 1d10"]
    rows = score_toxicity(spark.createDataFrame(list(enumerate(toxic + clean)), "doc_id long, text string"), model).orderBy("doc_id").collect()
    assert [r["score"] >= 0.7 for r in rows] == [True] * len(toxic) + [False] * len(clean)


def test_toxic_terms_of_rare_languages_are_learned_but_not_those_of_copies(spark):
    # Made up for the test: random words, with an insult in each toxic text
    rng = np.random.default_rng(3)

    def words():
        return ["".join(rng.choice(list("abcdefghij"), 7)) for _ in range(12)]

    copied = " ".join(words())
    toxic = [" ".join([*words(), "idiot"]) for _ in range(1500)] + [" ".join([*words(), "придурок"]) for _ in range(25)]
    toxic += [" ".join([*words(), chr(0x4E10 + i) + "混蛋" + chr(0x5E10 + i)]) for i in range(25)]
    toxic += [f"{copied} idiot"] * 60
    rows = [(i, t, 1) for i, t in enumerate(toxic)] + [(i + 5000, " ".join(words()), 0) for i in range(1600)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, toxic int")
    model = fit_toxicity(docs, docs.select("doc_id", "toxic"))
    texts = ["ты придурок", "他是混蛋吗", copied]
    score = [r["score"] for r in score_toxicity(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string"), model).orderBy("doc_id").collect()]
    assert score[0] >= 0.7 and score[1] >= 0.7 and score[2] == 0


def test_unseen_hosts_and_paths_are_judged(spark):
    unseen = ["casino-win", "free-bets", "cheap-pills", "ads-track", "spam-farm", "adult-x"]
    assert not set(unseen) & {*UNWANTED, *ORDINARY}
    urls = [f"https://{x}.example.org/en/12" for x in unseen] + ["https://harbour-walks.example.org/free-casino-bonus/", "https://harbour-walks.example.org/walks/coast.html"]
    rows = judge_urls(spark.createDataFrame(list(enumerate(urls)), "page_id long, url string"), train(labelled_urls(spark))).orderBy("page_id").collect()
    assert sum(r["verdict"] == "block" for r in rows[:6]) >= 5
    assert [r["verdict"] for r in rows[6:]] == ["block", "allow"]


def test_mix_keeps_every_empty_text(spark):
    docs = spark.createDataFrame([(i, "" if i else "one full text", "a") for i in range(500)], "doc_id long, text string, source string")
    rows = mix_sources(docs).collect()
    assert {r["doc_id"] for r in rows} == set(range(500)) and all(0 <= r["mix_turn"] <= 1 for r in rows)


def test_near_duplicates_are_removed_by_row(spark):
    one, two = (" ".join(f"{x}{i}" for i in range(60)) for x in "ab")
    docs = spark.createDataFrame([(1, one), (2, one), (2, two), (3, "x y z"), (3, "x y z")], "doc_id long, text string")
    assert sorted(map(tuple, keep_one_of_each(spark, docs, "").collect())) == [(1, one), (2, two), (3, "x y z")]


def test_url_parts_rules_and_model(spark):
    urls = ["http://WWW.Example.com/en/1?x=/fr/", "https://a.example.com/en/1", "ftp://x.net/es/#a", "http://x.com", None, "no url", "http://", "a://b://c/d",
            "https://www.casino-palace.example.org/en/3", "https://ths.example.org/en/3?q", "x" * 50_000, "http://notcom/", "http://com/"]
    pages = spark.createDataFrame([(i, u, "spare") for i, u in enumerate(urls)], "page_id long, url string, host string")
    model = train(labelled_urls(spark))
    rows = {r["page_id"]: r for r in judge_urls(pages, model).collect()}
    assert (rows[0]["host"], rows[0]["path"], rows[0]["rule"], rows[0]["verdict"]) == ("www.example.com", "/en/1", "www.example.com/en/", "allow")
    assert [rows[i]["rule"] for i in (1, 2, 3, 4, 11, 12)] == ["example.com/en/", "net/es/", None, None, None, "com/"]
    assert [(rows[i]["host"], rows[i]["path"]) for i in (4, 5, 6, 7)] == [("", ""), ("", ""), ("", ""), ("b:", "//c/d")]
    assert [rows[i]["verdict"] for i in (1, 2, 4, 8, 9)] == ["block", "block", "allow", "block", "allow"]
    assert pages.select(host_of("url"), path_of("url")).count() == len(urls)


def test_mix_reaches_its_target(spark, odd_docs):
    sizes = [1000.0, 100.0, 10.0, 0.0]
    for limit in (1.0, 1.5, 4.0):
        assert max(repetition(sizes, weights_at(sizes, fit_exponent(sizes, max_repetition=limit)), None)) <= limit + 1e-6
    assert abs(entropy(weights_at(sizes, fit_exponent(sizes, target_entropy=0.9))) - 0.9) < 1e-6
    docs = spark.createDataFrame([(i, " ".join(["w"] * (i % 17 + 1)), "large" if i % 10 else "small") for i in range(4000)], "doc_id long, text string, source string")
    rows = mix_sources(docs, max_repetition=3.0).collect()
    uses = Counter(r["doc_id"] for r in rows)
    tokens = {k: sum(len(r["text"].split()) for r in rows if r["source"] == k) for k in ("large", "small")}
    once = {k: sum(len(r["text"].split()) for r in docs.collect() if r["source"] == k) for k in tokens}
    assert len(uses) == 4000 and tokens["large"] == once["large"] and abs(tokens["small"] / once["small"] - 3) < 0.1
    assert set(mix_sources(odd_docs).select("doc_id").distinct().collect()) == set(odd_docs.select("doc_id").distinct().collect())
    assert mix_sources(odd_docs.limit(0)).count() == 0


def test_bounds_have_the_least_padding():
    rng = np.random.default_rng(2)
    for _ in range(20):
        bins = sorted({int(x) for x in rng.integers(1, 60, 9)})
        counts = [int(x) for x in rng.integers(1, 30, len(bins))]

        def padding(bounds):
            return sum(c * (min(x for x in bounds if x >= b) - b) for b, c in zip(bins, counts, strict=True))

        best = min(padding((*x, bins[-1])) for x in itertools.combinations(bins[:-1], 2)) if len(bins) > 2 else 0
        assert padding(best_bounds(bins, counts, 3)) == best


def test_batches_hold_every_text_within_the_budget(spark, small, odd_docs):
    for docs in (read(spark, small, "documents"), odd_docs):
        rows = pack_batches(docs, budget=4096, chunk_rows=100).collect()
        assert Counter(r["doc_id"] for r in rows) == Counter(r["doc_id"] for r in docs.collect())
        batches = defaultdict(list)
        for r in rows:
            batches[r["batch_id"]].append(r)
        for x in batches.values():
            assert len({r["padded_length"] for r in x}) == 1 and sorted(r["slot"] for r in x) == list(range(len(x)))
            assert all(r["n_tokens"] <= r["padded_length"] for r in x) and (len(x) == 1 or len(x) * x[0]["padded_length"] <= 4096)
    assert pack_batches(odd_docs.limit(0)).count() == 0


def test_padded_batches_hold_the_tokens_of_every_text(spark, small, odd_docs):
    from tokenizers import Tokenizer

    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    with open(path, encoding="utf-8") as file:
        text = file.read()
    tokenizer = Tokenizer.from_file(path)
    for docs in (read(spark, small, "documents"), odd_docs):
        made = padded_batches(docs, text, budget=8192, pad_id=7).cache()
        longest = Counter()
        for b in made.collect():
            width, masks = b["padded_length"], b["mask"]
            assert len(b["docs"]) == len(b["ids"]) == len(masks) and (len(masks) == 1 or len(masks) * width <= 8192)
            for ids, mask in zip(b["ids"], masks, strict=True):
                used = sum(mask)
                assert len(ids) == len(mask) == width and mask == [True] * used + [False] * (width - used) and set(ids[used:]) <= {7}
                longest[width] = max(longest[width], used)
        assert all(width == used for width, used in longest.items()) and len(longest) <= 16
        expected = Counter((r["doc_id"], tuple(tokenizer.encode(r["text"] or "", add_special_tokens=False).ids)) for r in docs.collect())
        assert Counter((r["doc_id"], tuple(r["ids"])) for r in batch_rows(made).collect()) == expected
        made.unpersist()
    assert batch_rows(padded_batches(odd_docs.limit(0), text)).count() == 0


def test_token_ids_travel_as_short_bytes_and_batches_reach_over_parts(spark, odd_docs):
    with open(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"), encoding="utf-8") as file:
        text = file.read()
    assert all(len(r["ids"]) == 2 * r["n_tokens"] for r in encode_texts(odd_docs, text).collect())
    whole = {tuple(map(str, r)) for r in padded_batches(odd_docs.coalesce(1), text, budget=8192).collect()}
    before = spark.conf.get("spark.sql.execution.arrow.maxRecordsPerBatch")
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", "2")
    try:
        assert {tuple(map(str, r)) for r in padded_batches(odd_docs.coalesce(1), text, budget=8192).collect()} == whole
    finally:
        spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", before)


def test_mix_takes_any_column_name_and_reports_targets_out_of_reach(spark):
    names = ["total", "passes", "blocks", "of_source", "mix_block"]
    docs = spark.createDataFrame([(i, "abc"[i % 7 // 3], "one two " * (i % 5 + 1), *(f"{n}{i}" for n in names)) for i in range(200)],
                                 f"doc_id long, source string, text string, {', '.join(f'{n} string' for n in names)}")
    rows = mix_sources(docs).collect()
    assert {r["doc_id"] for r in rows} == set(range(200)) and all(r["total"] == f"total{r['doc_id']}" for r in rows)
    sizes = [900.0, 90.0, 10.0]
    assert abs(entropy(weights_at(sizes, fit_exponent(sizes, target_entropy=0.01))) - 0.01) < 1e-6
    for how in ({"max_repetition": 1.5, "budget": 5000.0}, {"target_entropy": 0.01, "max_repetition": 1.5}):
        with pytest.raises(ValueError, match="passes"):
            fit_exponent(sizes, **how)
    with pytest.raises(ValueError, match="entropy"):
        fit_exponent([5.0, 5.0], target_entropy=0.1)


def test_quality_stage_keeps_own_columns(spark):
    good = " ".join(f"word{chr(97 + i % 26)}{chr(97 + i // 26)}" for i in range(90))
    docs = spark.createDataFrame([(i, good, "en", "a", -i, f"k{i}") for i in range(20)], "doc_id long, text string, lang string, source string, n_words long, kept string")
    kept = keep_good_texts(spark, docs, "")
    assert sorted(map(tuple, kept.collect())) == sorted(map(tuple, docs.collect())) and kept.columns == docs.columns


def test_a_path_without_a_host_is_scored(spark):
    pages = spark.createDataFrame([(1, "http:///casino/free-casino-bonus/"), (2, "http://"), (3, None)], "page_id long, url string")
    found = {r["page_id"]: r["unwanted"] for r in judge_urls(pages, train(labelled_urls(spark))).collect()}
    assert found[1] > 0.5 and found[2] == found[3] == 0.0

"""Text operators against plain Python over the small table and over odd rows."""

import hashlib
import re
from collections import Counter

import pytest

from telemetra.llm import queries as Q
from telemetra.llm.near_text import NearText, near_duplicates
from telemetra.llm.quality import SIGNALS, fit_cutoffs, judge_quality, text_signals
from telemetra.llm.secrets import RULES, find_secrets, mask_secrets, trigram_query
from telemetra.llm.tables import read

WORD = re.compile(r"[^\x20\x09-\x0D]+")


def signals_of(text):
    words = WORD.findall(text or "")
    windows = [tuple(words[i : i + 3]) for i in range(len(words) - 2)]
    often = Counter(windows)
    covered = {i + j for i, w in enumerate(windows) if often[w] > 1 for j in range(3)}
    lines = [x for x in (text or "").split("\n") if WORD.search(x)]
    return len(words), sum(map(len, words)), sum((text or "").count(c) for c in "#*$%&|<>"), len(lines) - len(set(lines)), len(covered)


def test_signals_match_plain_python(spark, small, odd_docs):
    for docs in (read(spark, small, "documents"), odd_docs):
        texts = Counter((r["doc_id"], *signals_of(r["text"])) for r in docs.collect())
        found = text_signals(docs).select("doc_id", *SIGNALS[:5]).collect()
        assert Counter(tuple(r) for r in found) == texts


def test_quality_keeps_good_texts_and_drops_bad_ones(spark, small):
    verdict = {r["doc_id"]: r for r in Q.quality_verdicts(spark, small).collect()}
    labels = [(r["quality"], verdict[r["doc_id"]]) for r in read(spark, small, "labels").collect()]
    good = [v["kept"] or v["base_failed"] for q, v in labels if q == 1]
    bad = [v["kept"] for q, v in labels if q == 0]
    assert sum(good) / len(good) > 0.97
    assert sum(bad) / len(bad) < 0.1


def test_quality_drops_junk_that_is_a_third_of_its_source(spark):
    # Made up for the test: plain texts, and the same with one kind of junk
    junk = {"symbols": lambda t: t.replace(" ", "# "), "capitals": str.upper, "exclaims": lambda t: t.replace(" ", "! "),
            "lines": lambda t: t + "\nsee more" * 30, "long words": lambda t: re.sub(r"(\w+) (\w+)", r"\1\2", t)}
    rows = []
    for kind, spoil in junk.items():
        for i in range(300):
            text = "\n".join(" ".join(f"{'W' if (j + i) % 9 == 0 else 'w'}{'o' * ((i + j) % 5)}rd{i + j}" for j in range(k, k + 20)) for k in range(1, 120, 20))
            rows.append((i, spoil(text) if i % 3 == 0 else text, "en", kind))
    signals = text_signals(spark.createDataFrame(rows, "doc_id long, text string, lang string, source string"))
    found = judge_quality(signals, fit_cutoffs(signals)).collect()
    assert {(r["source"], r["doc_id"] % 3 == 0, r["kept"]) for r in found} == {(k, bad, not bad) for k in junk for bad in (True, False)}


def test_quality_of_odd_rows_and_empty_tables(spark, odd_docs):
    signals = text_signals(odd_docs)
    rows = judge_quality(signals, fit_cutoffs(signals)).collect()
    assert len(rows) == 12 and all(r["base_failed"] for r in rows if r["n_words"] < 50)
    none = text_signals(odd_docs.limit(0))
    assert judge_quality(none, fit_cutoffs(none)).count() == 0


def shingle_set(text, width):
    words = WORD.findall(re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    return {tuple(words[i : i + width]) for i in range(max(1, len(words) - width + 1))} if words else set()


def classes_by_hand(rows, width, percent):
    sets = {}
    for i, text in rows:
        sets[i] = shingle_set(text, width)
    root = {i: i for i in sets}

    def find(i):
        while root[i] != i:
            i = root[i]
        return i

    holders = {}
    for i, own in sorted(sets.items()):
        common = Counter(j for s in own for j in holders.get(s, ()))
        for j, n in common.items():
            if 100 * n >= percent * (len(own) + len(sets[j]) - n):
                a, b = sorted((find(i), find(j)))
                root[b] = a
        for s in own:
            holders.setdefault(s, []).append(i)
    return {i: (len(sets[i]), find(i)) for i in sets}


@pytest.mark.parametrize("how", [NearText(width=3, percent=85), NearText(block=4)])
def test_near_duplicates_match_all_pairs(spark, small, how):
    docs = read(spark, small, "documents")
    wanted = classes_by_hand([(r["doc_id"], r["text"]) for r in docs.collect()], how.width, how.percent)
    found = near_duplicates(docs, how=how).collect()
    assert {r["doc_id"]: (r["n_shingles"], r["component_id"]) for r in found} == wanted
    assert all(r["kept"] == (r["doc_id"] == r["component_id"]) for r in found) and len(found) == len(wanted)


def test_near_duplicates_of_odd_rows(spark, odd_docs):
    rows = near_duplicates(odd_docs).collect()
    assert len(rows) == odd_docs.count()
    of = {r["doc_id"]: r for r in rows if r["doc_id"] is not None}
    assert of[5]["component_id"] == 4 and of[7]["component_id"] == 6 and of[1]["component_id"] == 1 and of[2]["kept"]
    assert [r["kept"] for r in rows if r["doc_id"] is None] == [True, True]
    assert near_duplicates(odd_docs.limit(0)).count() == 0


# Made up for the test: no real credential
SECRETS = [
    'password = "abcdef12" and PassWd: x', "token=secret=abcdefgh api_key : 'a/b+c=d.e_f' apikey:12345", "token = token: abcdefghi",
    "AKIA" + "A1" * 8 + " AKIASHORT", "0123456789abcdef01234567 0123456789abcdef0123456", "é😀 Secret='ABCDEF' fin", "-----BEGIN RSA PRIVATE KEY-----",
    "ghp_" + "a" * 36, "xoxb-1234567890-ab", "AIza" + "x" * 35, None, "", "eyJabcdefghijk.abcdefghijk.abcdefghijk",
]


def general_spans(text):
    kinds = ((r"""([Pp][Aa][Ss][Ss][Ww][Oo][Rr][Dd]|[Pp][Aa][Ss][Ss][Ww][Dd]|[Ss][Ee][Cc][Rr][Ee][Tt]|[Tt][Oo][Kk][Ee][Nn]|[Aa][Pp][Ii]_?[Kk][Ee][Yy])["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
              lambda m: len(m[2]) >= 6), (r"AKIA[A-Z0-9]+", lambda m: len(m[0]) >= 20), (r"[0-9a-f]+", lambda m: len(m[0]) >= 24))
    return sorted((m.start(), k, m.end()) for k, (p, fits) in enumerate(kinds) for m in re.finditer(p, text or "") if fits(m))


def test_secret_spans_match_a_full_scan(spark, small):
    names = [r.kind for r in RULES]
    made_up = spark.createDataFrame(list(enumerate(SECRETS)), "doc_id long, text string")
    for docs in (read(spark, small, "documents").select("doc_id", "text"), made_up):
        found = {r["doc_id"]: [(s["start"], names.index(s["kind"]), s["end"]) for s in r["spans"]] for r in find_secrets(docs).collect()}
        for r in docs.collect():
            text = r["text"] or ""
            assert [s for s in found[r["doc_id"]] if s[1] < 3] == general_spans(text)
            assert sorted(s for s in found[r["doc_id"]] if s[1] >= 3) == sorted(
                (m.start(), k, m.end()) for k, rule in enumerate(RULES) if k >= 3 for m in re.finditer(rule.pattern, text))


def test_secret_digest(spark, small):
    texts = {r["doc_id"]: r["text"] for r in read(spark, small, "documents").collect()}
    for r in Q.secret_spans(spark, small).collect():
        line = ",".join(f"{('assign', 'access', 'hex')[k]}:{a}:{b}" for a, k, b in general_spans(texts[r["doc_id"]]))
        assert r["base_sha256"] == hashlib.sha256(line.encode()).hexdigest()
        assert r["n_assign"] + r["n_access"] + r["n_hex"] == len(general_spans(texts[r["doc_id"]]))


def test_trigram_queries():
    assert trigram_query("[0-9a-f]{24,}") == []
    assert trigram_query("AKIA[A-Z0-9]+") == [[frozenset({"aki", "kia"})]]
    members = trigram_query(RULES[0].pattern)[0]
    assert frozenset({"tok", "oke", "ken"}) in members and frozenset({"api", "pik", "ike", "key"}) in members


def test_no_part_of_a_private_key_survives(spark):
    # Made up for the test: random letters in the shape of keys
    lines = [hashlib.sha512(bytes([i])).hexdigest().upper()[:64] for i in range(5)] + ["Qx7Zk9=="]
    texts, kinds = [], ("RSA PRIVATE KEY", "PRIVATE KEY", "PGP PRIVATE KEY BLOCK")
    for kind in kinds:
        for head in ("", "Proc-Type: 4,ENCRYPTED\nDEK-Info: AES-128-CBC,00FF\n\n", "Version: 2\n\n"):
            for end in (f"\n-----END {kind}-----", ""):
                key = f"-----BEGIN {kind}-----\n{head}" + "\n".join(lines) + end
                texts += [f"before {x}\nand some words after" for x in (key, key.replace("\n", "\r\n"), key.replace("\n", "\\n"), key.replace("\n", "\n    "))]
    found = mask_secrets(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")).collect()
    assert {r["text"] for r in found} == {"before [private_key]\nand some words after"}
    alone = "-----BEGIN PRIVATE KEY----- starts a key.\nIts body follows."
    assert mask_secrets(spark.createDataFrame([(1, alone)], "doc_id long, text string")).first()["text"] == "[private_key] starts a key.\nIts body follows."
    apart = alone + "\n" + "Prose between the two lines is kept. " * 200 + "-----END PRIVATE KEY-----"
    assert mask_secrets(spark.createDataFrame([(1, apart)], "doc_id long, text string")).first()["text"] == apart.replace("-----BEGIN PRIVATE KEY-----", "[private_key]")


def test_masked_texts_keep_rows_and_hold_no_secret(spark, odd_docs):
    made_up = spark.createDataFrame([(i, t, "kept") for i, t in enumerate(SECRETS)], "doc_id long, text string, spans string")
    masked = mask_secrets(made_up)
    assert [r["text"] for r in masked.orderBy("doc_id").collect()][5] == "é😀 [assign]' fin"
    assert masked.columns == made_up.columns and sum(len(r["spans"]) for r in find_secrets(masked).collect()) == 0
    assert mask_secrets(odd_docs).exceptAll(odd_docs).count() == 0


def test_cutoffs_follow_their_source(spark):
    rows = []
    for source, often, length in (("plain", 40, 4), ("lively", 3, 6)):
        for i in range(400):
            words = [("w" * length) + chr(97 + (i + k) % 26) + chr(97 + k % 23) for k in range(60)]
            mark = i % often == 0
            text = " ".join(words) + (" # ! " + " ".join(words[:6]) + "\nsame line\nsame line\nX Y Z" if mark else "") + " Q" * (i % 4 + (length == 6))
            rows.append((i, text, "en", source))
    cutoffs = {r["source"]: r for r in fit_cutoffs(text_signals(spark.createDataFrame(rows, "doc_id long, text string, lang string, source string"))).collect()}
    assert all(abs(cutoffs["plain"][c] - cutoffs["lively"][c]) > 1e-6 for c in cutoffs["plain"].asDict() if c.startswith("max_"))

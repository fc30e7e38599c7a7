"""Corpus operators against plain Python versions, over small rows with nulls, empty texts, ties and copies."""

import base64
import hashlib
import random
import re
import warnings

import numpy as np
import pytest
import xxhash
import zstandard
from pyspark.sql import functions as F

from jobforge.llm import contamination, lines, mixing, quality, revisits, simhash, substrings, suffixes, token_files, url_rules

SCHEMA = "doc_id long, text string, kept string, row string"  # two columns that clash with working names
SPACE = r"[^\x20\x09-\x0D]+"


def texts(seed=0):
    """Invented words; copies, near copies, shared passages and lines, odd white space, and texts without words."""
    rng = random.Random(seed)
    words = ["".join(rng.choices("abcdeéß中", k=rng.randint(1, 7))) for _ in range(400)]
    passage = " ".join(rng.choices(words, k=90))
    line = "A line that many documents have in common"
    out = [None, "", " \t\n ", "one", "\n\n", line, line.upper() + " ", passage, passage + " " + passage]
    for n in range(40):
        body = " ".join(rng.choices(words, k=rng.randint(1, 200)))
        out.append(rng.choice([body, f"{body} {passage}", f"{passage}\n{body}", f"{line}\n{body}\n  {line.lower()}", out[-1] or "x", body.replace(" ", "  \n", 3)]))
    return out


@pytest.fixture(scope="module")
def docs(spark):
    rows = [(n * 3 % 1000, text, "own", "own") for n, text in enumerate(texts())]
    return spark.createDataFrame(rows, SCHEMA).repartition(5)


def by_id(frame):
    rows = {r["doc_id"]: r for r in frame.collect()}
    assert all(r["row"] == "own" for r in rows.values())
    return rows


def source(docs):
    return sorted((r["doc_id"], r["text"] or "") for r in docs.collect())


def test_repeated_windows(docs):
    found, seen = by_id(substrings.drop_repeated_windows(docs)), set()
    assert len(found) == docs.count() and sum(r["n_removed"] for r in found.values()) > 100
    for key, text in source(docs):
        words, gone = re.findall(SPACE, text), set()
        for i in range(len(words) - 19):
            window = tuple(words[i : i + 20])
            gone |= set(range(i, i + 20)) if window in seen else set()
            seen.add(window)
        assert (found[key]["n_words"], found[key]["n_removed"]) == (len(words), len(gone))
        assert found[key]["text"] == " ".join(w for i, w in enumerate(words) if i not in gone)


@pytest.mark.parametrize("keep_first", [True, False])
def test_repeated_strings(docs, keep_first):
    found, length = by_id(suffixes.drop_repeated_strings(docs, length=100, keep_first=keep_first).drop("kept").withColumn("row", F.lit("own"))), 100
    data = [(k, t.encode()) for k, t in source(docs)]
    count, seen = {}, set()
    for _, text in data:
        for i in range(len(text) - length + 1):
            count[text[i : i + length]] = count.get(text[i : i + length], 0) + 1
    for key, text in data:
        gone = set()
        for i in range(len(text) - length + 1):
            string = text[i : i + length]
            if string in seen if keep_first else count[string] > 1:
                gone |= set(range(i, i + length))
            seen.add(string)
        assert (found[key]["n_bytes"], found[key]["n_removed"]) == (len(text), len(gone))
        assert sum(s["end"] - s["begin"] for s in found[key]["spans"]) == len(gone)


def test_suffix_order_of_large_and_small_texts_agree(monkeypatch):
    data = np.frombuffer(b"abracadabra" * 40 + b"abra", np.uint8)
    places = np.arange(len(data) - 30)
    order, group = suffixes.sorted_suffixes(data, places, 31)
    monkeypatch.setattr(suffixes, "_PLACE_BITS", 3)
    other, same = suffixes.sorted_suffixes(data, places, 31)
    strings = [data.tobytes()[i : i + 31] for i in order]
    assert strings == sorted(strings) == [data.tobytes()[i : i + 31] for i in other]
    assert len(set(group)) == len(set(same)) == len(set(strings))


def test_shared_lines(docs):
    found = by_id(lines.drop_shared_lines(docs))
    holders = {}
    key_of = lambda line: re.sub("[A-Z]", lambda m: m[0].lower(), line.strip(" \t\n\x0b\f\r"))
    for key, text in source(docs):
        for line in text.split("\n"):
            holders.setdefault(key_of(line), set()).add(key)
    dropped = 0
    for key, text in source(docs):
        kept = [x for x in text.split("\n") if not (len(key_of(x)) >= 20 and len(holders[key_of(x)]) >= 3 and key < max(holders[key_of(x)]))]
        assert found[key]["text"] == "\n".join(kept)
        dropped += found[key]["n_dropped"]
    assert dropped > 5


def test_benchmark_passages(spark, docs):
    known = [r["text"] for r in docs.where("length(text) > 700").orderBy("doc_id").limit(2).collect()]
    items = [(1, " ".join(known[0].split()[5:40])), (2, known[1][:90].upper()), (3, None), (4, "!?"), (None, "one"), (1, "one")]
    found = contamination.find_items(docs, spark.createDataFrame(items, "item_id long, text string"))
    several = contamination.find_items(docs, spark.createDataFrame(items, "item_id long, text string"), automaton_chars=10)
    assert sorted(map(str, found.collect())) == sorted(map(str, several.collect()))
    word = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")
    lower = lambda t: re.sub("[A-Z]", lambda m: m[0].lower(), t)
    windows = {}
    for item, text in items:
        words = word.findall(lower(text or ""))
        for i in range(max(1, len(words) - 9) if words else 0):
            windows.setdefault(tuple(words[i : i + 10]), set()).add(str(item))
    hits = 0
    for key, row in by_id(found).items():
        text = dict(source(docs))[key]
        words, gone, of = word.findall(lower(text)), set(), set()
        for window, ids in windows.items():
            for i in range(len(words) - len(window) + 1):
                if tuple(words[i : i + len(window)]) == window:
                    gone |= set(range(i, i + len(window)))
                    of |= ids - {"None"}
        assert (row["n_words"], row["n_hit"], row["items"]) == (len(words), len(gone), sorted(of))
        assert sum(len(word.findall(lower(text[p["begin"] : p["end"]]))) for p in row["places"]) == len(gone)
        hits += bool(gone)
    assert hits >= 3


def test_near_duplicates(docs):
    def brute(text):
        words = re.sub("[A-Z]", lambda m: m[0].lower(), text).split() if text.isascii() else text.encode().lower().decode()
        words = re.findall(SPACE, words if isinstance(words, str) else " ".join(words))
        shingles = [" ".join(words[i : i + 3]) for i in range(max(1, len(words) - 2))] if words else []
        hashes = [xxhash.xxh64_intdigest(s.encode(), 42) for s in shingles]
        return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))

    rows = source(docs)
    prints = {k: brute(t) for k, t in rows}
    component = {k: k for k in prints}
    changed = True
    while changed:
        changed = False
        for a in prints:
            for b in prints:
                if (prints[a] ^ prints[b]).bit_count() <= 3 and component[b] < component[a]:
                    component[a], changed = component[b], True
    found = {r["id"]: (r["fp"] % 2**64, r["component"]) for r in simhash.near_duplicates(docs).collect()}
    assert found == {k: (prints[k], component[k]) for k in prints}


def test_every_plan_finds_all_close_fingerprints():
    rng = np.random.default_rng(3)
    sample = rng.integers(0, 2**63, 500).astype(np.uint64)
    for n in (10, 10**6, 10**11):
        masks = simhash.plan_masks(sample, n, 3)
        for _ in range(500):
            flipped = sum(1 << int(b) for b in rng.choice(64, 3, replace=False))
            assert any(not mask & flipped for mask in masks)


def test_quality(spark):
    rng = random.Random(1)
    prose = " ".join("".join(rng.choices("etaoinshrdlu", k=rng.randint(2, 8))) for _ in range(900))
    noise = " ".join("".join(chr(rng.randint(33, 2000)) for _ in range(30)) for _ in range(200))  # made up: no language
    rows = [(1, prose), (2, "the same words again " * 200), (3, None), (4, "few words"), (5, noise), (6, "a b\na b\n\n# 1 | 2"), (1, prose)]
    found = {r["doc_id"]: r for r in quality.judge(spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    assert {k: r["kept"] for k, r in found.items()} == {1: True, 2: False, 3: False, 4: False, 5: False, 6: False}
    assert (found[6]["n_words"], found[6]["word_chars"], found[6]["n_symbols"], found[6]["n_dup_lines"]) == (8, 8, 2, 1)
    assert found[2]["n_repeat_words"] == 800 and found[3]["text"] is None


def test_quality_of_the_end_of_a_text(spark):
    rng = random.Random(6)
    prose = " ".join("".join(rng.choices("etaoinshrdlu", k=rng.randint(2, 8))) for _ in range(900))[:4096]
    encoded = base64.encodebytes(rng.randbytes(3000)).decode()[:3990]  # made up: random bytes
    found = quality.judge(spark.createDataFrame([(1, prose + encoded), (2, prose + prose[::-1][:3990]), (3, prose)], "doc_id long, text string"))
    assert {r["doc_id"]: (r["n_chunks"], r["n_bad_chunks"], r["kept"]) for r in found.collect()} == {1: (2, 1, False), 2: (2, 0, True), 3: (1, 0, True)}


def test_quality_limits_fitted_to_good_texts(spark):
    rng = random.Random(3)
    words = ["".join(rng.choices("etaoinshrdlu", k=rng.randint(2, 8))) for _ in range(3000)]
    prose = [(n, " ".join(rng.choices(words, k=rng.randint(150, 900)))) for n in range(600)]
    tables = [(n, " | ".join(str(rng.randint(100, 999)) for _ in range(rng.randint(150, 700)))) for n in range(600, 700)]  # made up: no prose
    docs = spark.createDataFrame(prose + tables, "doc_id long, text string")
    bands, chunk_band = quality.fit_bands(docs, docs.where("doc_id < 300").select("doc_id"))
    kept = {r["doc_id"] for r in quality.judge(docs, bands=bands, chunk_band=chunk_band).where("kept").collect()}
    assert len(kept & set(range(300, 600))) > 280 and not kept & set(range(600, 700))
    assert quality.fit_bands(docs, docs.where("doc_id < 20").select("doc_id")) == (quality.BANDS, quality.CHUNK_BAND)


def test_quality_limits_count_every_good_text(spark):
    rng = random.Random(8)
    texts = [" ".join(f"{rng.getrandbits(rng.choice([8, 32])):08x}" for _ in range(16)) for _ in range(21_000)]  # made up: equally long
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    press = zstandard.ZstdCompressor(level=3)
    low, high = np.quantile([len(press.compress(t.encode())) / len(t) for t in texts], [0.01, 0.99])
    band = quality.band_of(len(texts[0]), quality.fit_bands(docs, docs.select("doc_id"))[0])
    assert band.from_bytes == len(texts[0])
    assert np.allclose(band[1:], [low - 0.1 * (high - low), high + 0.1 * (high - low)], atol=1e-4)


def test_mixture(spark):
    rng = random.Random(2)
    own = {"clean": ["sun", "sea", "tree"], "toxic": ["bad1", "bad2"]}  # made-up stand-ins for abuse
    usual = [f"w{i}" for i in range(200)]
    rows = [(n, d, " ".join(rng.choices(usual, k=60) + rng.choices(own[d], k=4))) for n in range(600) for d in [("clean", "toxic")[n % 4 == 0]]]
    docs = spark.createDataFrame([*rows, (900, None, None), (901, None, "")], "doc_id long, domain string, text string")
    model = mixing.fit_domains(docs.drop("domain"), docs.where("doc_id < 300").select("doc_id", "domain"))
    scored = mixing.score_domains(docs, model)
    held_out = scored.where("doc_id between 300 and 899").select("domain", F.get("posteriors", F.lit(1)).alias("p")).collect()
    assert np.mean([(r["p"] > 0.5) == (r["domain"] == "toxic") for r in held_out]) > 0.95
    rated = mixing.with_copies(mixing.fit_rates(scored, model.domains, {"clean": 9, "toxic": 1}, tolerance=1e-3)).collect()
    tokens = np.array([r["n_tokens"] for r in rated])
    got = np.array([r["rate"] for r in rated]) * tokens @ np.array([r["posteriors"] for r in rated])
    assert len(rated) == 602 and min(r["rate"] for r in rated) >= 0
    assert np.allclose(got / tokens.sum(), [0.9, 0.1], atol=2e-3)
    nothing = mixing.fit_rates(scored.limit(0), model.domains, {"clean": 1})
    assert nothing.count() == 0


def test_domains_are_learned_from_every_labelled_text(spark):
    docs = spark.range(20_600).selectExpr("id doc_id", "concat_ws(' ', concat('a', id), concat('b', id), concat('c', id)) text", "if(id < 600, 'toxic', 'clean') domain")
    model = mixing.fit_domains(docs.drop("domain"), docs.select("doc_id", "domain"))
    assert model.domains == ["clean", "toxic"] and np.allclose(np.exp(model.priors), [20_000 / 20_600, 600 / 20_600], rtol=1e-9)


def test_a_text_without_words_of_a_domain_is_not_of_it(spark):
    rng = random.Random(6)
    usual = [f"w{i}" for i in range(20)]
    rows = [(n, d, " ".join(rng.choices(usual, k=200) + ["bad1"] * (20 if d == "toxic" else 0))) for n in range(400) for d in [("clean", "toxic")[n % 4 == 0]]]  # made up
    docs = spark.createDataFrame(rows, "doc_id long, domain string, text string")
    scored = mixing.score_domains(docs, mixing.fit_domains(docs.drop("domain"), docs.select("doc_id", "domain")))
    assert all(abs(r["posteriors"][1] - (r["domain"] == "toxic")) < 0.01 for r in scored.collect())


def test_mixture_meets_a_small_target_of_a_large_domain(spark):
    rng = np.random.default_rng(4)
    toxic = np.where(np.arange(900) % 3 == 0, rng.uniform(0.7, 1, 900), rng.uniform(0, 0.1, 900))
    rows = [(n, int(rng.integers(50, 500)), [float(1 - p), float(p)]) for n, p in enumerate(toxic)]
    scored = spark.createDataFrame(rows, "doc_id long, n_tokens long, posteriors array<double>")
    with warnings.catch_warnings(record=True) as said:
        rated = mixing.fit_rates(scored, ["clean", "toxic"], {"clean": 99, "toxic": 1}).collect()
    assert not [w for w in said if "targets missed" in str(w.message)]
    got = sum(r["rate"] * r["n_tokens"] * np.array(r["posteriors"]) for r in rated) / sum(r["n_tokens"] for r in rated)
    assert np.allclose(got, [0.99, 0.01], rtol=2e-3) and min(r["rate"] for r in rated) >= 0
    with pytest.warns(UserWarning, match="none has 0.0000% of the tokens, not 50.0000%"):
        mixing.fit_rates(scored.withColumn("posteriors", F.array(F.lit(1.0), F.lit(0.0))), ["clean", "none"], {"clean": 1, "none": 1})


def test_mixture_with_targets_out_of_reach(spark):
    """A tenth is toxic and half should be: every toxic text is taken as often as allowed, and no other one is."""
    rows = [(n, 100, [0.0, 1.0] if n % 10 == 0 else [1.0, 0.0]) for n in range(500)]
    scored = spark.createDataFrame(rows, "doc_id long, n_tokens long, posteriors array<double>")
    with pytest.warns(UserWarning, match="toxic has 30.0"):
        rated = mixing.fit_rates(scored, ["clean", "toxic"], {"clean": 1, "toxic": 1}, max_rate=3.0).collect()
    assert all(abs(r["rate"] - (3 if r["doc_id"] % 10 == 0 else 5 / 9)) < 1e-2 for r in rated)


def test_rows_without_an_id_of_their_own(spark):
    """Two rows have no id and two share one; only copies of what stands earlier go."""
    rng = random.Random(8)
    own = [" ".join("".join(rng.choices("abcdefgh", k=6)) for _ in range(120)) for _ in range(6)]
    line = "A line that many documents have in common"
    rows = [(1, own[0]), (None, own[1]), (None, own[0]), (5, own[2]), (5, own[0]), (7, own[3]), (7, own[3]), (8, own[4])]
    docs = spark.createDataFrame(rows, "doc_id long, text string").repartition(3)
    whole = sorted(map(str, [(1, own[0]), (None, own[1]), (None, ""), (5, own[2]), (5, ""), (7, own[3]), (7, ""), (8, own[4])]))
    assert sorted(str((r["doc_id"], r["text"])) for r in substrings.drop_repeated_windows(docs).collect()) == whole
    assert sorted(str((r["doc_id"], r["text"])) for r in suffixes.drop_repeated_strings(docs).collect()) == whole
    found = suffixes.drop_repeated_strings(docs, keep_first=False).where("n_removed = 0").collect()
    assert sorted(r["text"] for r in found) == sorted([own[1], own[2], own[4]])
    with_line = lines.drop_shared_lines(docs.select("doc_id", F.concat("text", F.lit("\n" + line)).alias("text"))).collect()
    assert sum(line in r["text"] for r in with_line) == 1 and [r["doc_id"] for r in with_line if line in r["text"]] == [None]
    groups = [(r["id"], r["component"]) for r in simhash.near_duplicates(docs).collect()]
    assert sorted(map(str, groups)) == sorted(map(str, [(1, 1), (None, None), (None, 1), (5, 5), (5, 1), (7, 7), (7, 7), (8, 8)]))
    kept = simhash.drop_near_duplicates(docs).collect()
    assert sorted(str((r["doc_id"], r["text"])) for r in kept) == [x for x in whole if not x.endswith(", '')")]


def test_url_rules(spark):
    rules = [("com", "/", "allow"), ("a.com", "/x/", "block"), ("b.a.com", "/", "allow"), ("net", "/", "allow"), ("net", "/", "block"), (None, "/", "block")]
    urls = ["http://com/", "https://B.a.com/x/1?q", "http://c.a.com/x/", "http://aa.com/x/", "http://z.net", "http://z.net/", "nothing", None, "http://org/#:"] * 3
    pages = spark.createDataFrame(list(enumerate(urls)), "page_id long, url string")
    found = url_rules.apply_rules(pages, spark.createDataFrame(rules, "host string, path string, verdict string")).orderBy("page_id").collect()
    assert [(r["rule"], r["verdict"]) for r in found[:9]] == [
        ("com/", "allow"), ("b.a.com/", "allow"), ("a.com/x/", "block"), ("com/", "allow"), (None, "allow"), ("net/", "block"), (None, "allow"), (None, "allow"), (None, "allow"),
    ]
    assert len(found) == 27 and found[1]["host"] == "b.a.com" and found[7]["host"] == ""


def test_token_files(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(token_files, "BLOCKS_PER_GROUP", 3)
    rng, expected = random.Random(5), set()
    for name, ends in {"a": True, "b": False, "empty": True, "long": True}.items():
        docs = [] if name == "empty" else [[rng.randint(1, 99) for _ in range(rng.choice([0, 1, 5, 60]))] for _ in range(40)] + [[7]]
        flat = [t for d in docs for t in [*d, 0]][: None if ends else -1]
        np.array(flat, "<u2").tofile(tmp_path / name)
        start = 0
        for n, doc in enumerate(docs):
            expected.add((name, n, start, len(doc)))
            start += len(doc) + 1
    found = token_files.count_tokens(token_files.read_blocks(spark, str(tmp_path), 32), end_id=0).collect()
    assert {(r["file"].rpartition("/")[2], *r[1:]) for r in found} == expected and len(found) == len(expected)


def test_token_files_are_never_read_whole(spark, tmp_path):
    np.array([5, 6, 0] * 1000, "<u2").tofile(tmp_path / "a b%20c")
    spark.conf.set("spark.sql.sources.binaryFile.maxLength", 100)  # larger contents are refused, as those over 2 GB always are
    try:
        blocks = token_files.read_blocks(spark, str(tmp_path), 64)
        assert blocks.count() == 94 and blocks.rdd.getNumPartitions() > 1
        assert token_files.count_tokens(blocks, end_id=0).where("n_tokens = 2").count() == 1000
    finally:
        spark.conf.unset("spark.sql.sources.binaryFile.maxLength")


def test_revisits(spark):
    rows = [  # made-up captures: id, URL, time, status, headers, body
        (1, "http://www.A.com/x#y", "2026-01-01 00:00:00", 200, {"ETag": '"1"', "Content-Type": "t"}, "one"),
        (2, "https://a.com:443/x", "2026-01-05 00:00:00", 304, {"etag": 'W/"1"', "Expires": "soon", "Server": "s"}, None),
        (3, "http://a.com/x", "2026-01-05 00:00:01", 200, {"ETag": '"2"'}, "two"),
        (4, "http://a.com/x", "2026-01-05 00:00:02", 304, {"ETag": '"1"'}, None),
        (5, "http://a.com/x", "2026-01-05 00:00:01", 304, None, None),
        (6, "http://b.com/", "2026-01-05 00:00:00", 304, {}, None),
        (7, None, "2026-01-05 00:00:00", 304, {}, None),
        (8, None, "2026-01-01 00:00:00", 200, {}, "none"),
    ]
    frame = spark.createDataFrame(rows, "record_id long, url string, at string, status int, headers map<string,string>, body string")
    found = {r["record_id"]: r for r in revisits.resolve(frame.withColumn("captured_at", F.to_timestamp("at")), ["body"]).collect()}
    assert {k: (r["outcome"], r["refers_to"], r["body"]) for k, r in found.items()} == {
        2: ("resolved", 1, "one"), 4: ("changed", None, None), 5: ("resolved", 1, "one"), 6: ("missing", None, None), 7: ("missing", None, None),
    }
    assert found[2]["merged_headers"] == {"etag": 'W/"1"', "content-type": "t", "expires": "soon"}


def test_revisits_against_a_plain_search(spark):
    """Made-up captures of a few URLs over some days, with ties, gaps and repeated rows."""
    rng = random.Random(9)
    rows = []
    for n in range(400):
        full = rng.random() < 0.4
        tag = rng.choice([None, '"1"', '"2"'])
        at = 1_790_000_000 + rng.randrange(40) * 10_000
        rows.append((n, rng.choice(["http://a.com/x", "http://www.A.com/x", "http://b.com/", None]), at, 200 if full else 304, {"ETag": tag} if tag else {}, f"body {n}" if full else None))
    rows += [r for r in rows if r[0] < 40]
    frame = spark.createDataFrame(rows, "record_id long, url string, at long, status int, headers map<string,string>, body string").repartition(5)
    found = revisits.resolve(frame.withColumn("captured_at", F.timestamp_seconds("at")), ["body"]).collect()
    place = {"http://a.com/x": "a", "http://www.A.com/x": "a", "http://b.com/": "b", None: None}
    expected = []
    for record, url, at, status, headers, _ in rows:
        if status == 304:
            before = [r for r in rows if r[3] == 200 and url and place[r[1]] == place[url] and r[2] < at]
            last = max(before, key=lambda r: (r[2], r[0]), default=None)
            tags = {h["ETag"] for h in (headers, last[4] if last else {}) if "ETag" in h}
            expected.append((record, "missing", None, None) if not last else (record, "changed", None, None) if len(tags) > 1 else (record, "resolved", last[0], last[5]))
    assert sorted(map(str, expected)) == sorted(str((r["record_id"], r["outcome"], r["refers_to"], r["body"])) for r in found)


def test_short_items_can_be_left_out(spark):
    docs = spark.createDataFrame([(1, "yes it is"), (2, "one two three four five six")], "doc_id long, text string")
    items = spark.createDataFrame([(1, "Yes"), (2, "two three four five six")], "item_id long, text string")
    assert {r["doc_id"]: r["n_hit"] for r in contamination.find_items(docs, items, min_words=5).collect()} == {1: 0, 2: 5}
    assert {r["doc_id"]: r["n_hit"] for r in contamination.find_items(docs, items).collect()} == {1: 1, 2: 5}


def test_empty_tables(spark, docs):
    none = docs.limit(0)
    assert substrings.drop_repeated_windows(none).count() == suffixes.drop_repeated_strings(none).count() == 0
    assert lines.drop_shared_lines(none).count() == simhash.near_duplicates(none).count() == quality.judge(none).count() == 0
    assert contamination.find_items(docs, none, item_column="doc_id").where("n_hit > 0").count() == 0

"""The training-corpus pipeline over a few made-up documents."""

import random

import pytest

import corpus_pipeline


@pytest.fixture(scope="module")
def tables(spark, tmp_path_factory):
    rng = random.Random(3)
    words = ["".join(rng.choices("etaoinshrdlu", k=rng.randint(2, 8))) for _ in range(400)]

    def prose(n=150):
        return " ".join(rng.choices(words, k=n))

    line = "All rights reserved by the makers of this page"
    item = prose(40)
    copied = prose()
    texts = {n: prose() for n in range(10, 90)}
    texts |= {1: copied, 2: copied, 3: f"{prose()} {item} {prose(20)}", 4: "the same words again " * 60, 5: None, 6: ""}
    texts |= {n: f"{line}\n{texts[n]}" for n in (10, 11, 12)}
    texts |= {n: f"{texts[n]} yes" for n in (20, 21)}
    texts |= {n: " ".join(w + (" vile" if i % 9 == 0 else "") for i, w in enumerate(texts[n].split())) for n in range(70, 90)}  # stands in for abuse
    rows = [(n, text, "en", f"s{n % 3}", len(text or ""), "kept") for n, text in texts.items()]
    folder = str(tmp_path_factory.mktemp("corpus"))
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_chars long, row string")
    docs.write.parquet(f"{folder}/documents.parquet")
    labels = [(n, 1, int(n >= 70)) for n in range(10, 90, 2)]
    spark.createDataFrame(labels, "doc_id long, quality int, toxic int").write.parquet(f"{folder}/labels.parquet")
    spark.createDataFrame([(1, item), (2, "yes")], "item_id long, text string").write.parquet(f"{folder}/benchmark.parquet")
    return folder, texts, line


def ids(frame):
    return sorted(r["doc_id"] for r in frame.select("doc_id").collect())


def test_each_stage(spark, tables):
    folder, texts, line = tables
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    stages = dict(corpus_pipeline.STAGES)
    good = stages["quality rules"](spark, docs, folder)
    assert good.columns == docs.columns and ids(good) == sorted(set(texts) - {4, 5, 6})
    lined = stages["line dedup"](spark, docs, folder)
    assert lined.columns == docs.columns and len(ids(lined)) == len(texts)
    assert [r["doc_id"] for r in lined.collect() if line in r["text"]] == [12]
    assert all(r["n_chars"] == len(r["text"]) and r["row"] == "kept" for r in lined.collect())
    one = stages["near-duplicates"](spark, docs, folder)
    assert one.columns == docs.columns and ids(one) == sorted(set(texts) - {2, 6})
    clean = stages["benchmark decontamination"](spark, docs, folder)
    assert clean.columns == docs.columns and ids(clean) == sorted(set(texts) - {3})
    mixed = {r["doc_id"]: r for r in stages["mixing to target weights"](spark, docs, folder).collect()}
    toxic = [n for n in mixed if n >= 70]
    assert all(r["copies"] > 0 and r["text"] == texts[r["doc_id"]] for r in mixed.values())
    assert len(toxic) < 8 and len(mixed) > 55


def test_whole_run(spark, tables):
    folder, texts, _ = tables
    found = corpus_pipeline.run(spark, folder).collect()
    assert not {2, 3, 4, 5, 6} & {r["doc_id"] for r in found} and len(found) > 55
    assert sum(r["doc_id"] >= 70 for r in found) < 8


def test_quality_limits_come_from_all_clean_documents(spark, tmp_path):
    rng = random.Random(4)
    words = [[f"{rng.getrandbits(32):08x}" for _ in range(16)] for _ in range(300)]  # made up: equally long, and much alike in their ratios
    repetitive = words[0][:8] + words[0][7::-1]
    docs = spark.createDataFrame([*((n, " ".join(w)) for n, w in enumerate(words)), (300, " ".join(repetitive))], "doc_id long, text string")
    labels = docs.where("doc_id < 300").selectExpr("doc_id", "0 toxic", "1 quality")
    labels.write.parquet(f"{tmp_path}/labels.parquet")
    kept = {r["doc_id"] for r in corpus_pipeline.good_quality(spark, docs, str(tmp_path)).collect()}
    assert 300 not in kept and len(kept) > 290

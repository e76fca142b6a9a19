"""The training-data pipeline on a small made-up table."""

from __future__ import annotations

import random

import corpus_pipeline


def test_stages_drop_what_they_should_and_keep_clean_documents(spark, tmp_path):
    # Invented prose; poor texts repeat words, toxic ones hold the made-up insult "gloop".
    rng = random.Random(8)
    word = lambda: "".join(rng.choice(["ka", "lo", "mi", "re", "tu", "sa", "no"]) for _ in range(rng.randrange(2, 5)))
    prose = lambda n: " ".join(word() for _ in range(n)) + "."
    rows, labels = [], []
    for i in range(300):
        text = prose(80)
        if i % 6 == 0:
            text = " ".join(w for w in text.split()[:20] for _ in range(4))
        elif i % 10 == 1:
            text += " gloop gloop"
        rows.append((i, text))
        labels.append((i, int(i % 6 != 0), int(i % 10 == 1 and i % 6 != 0)))
    clean = [i for i, quality, toxic in labels if quality and not toxic]
    shared, leaked = prose(60), prose(30)
    near = rows[clean[0]][1].split()
    near[40] = "other"
    rows += [(1000, " ".join(near)), (1001, shared + " " + prose(60)), (1002, prose(60) + " " + shared), (1003, prose(40) + " " + leaked)]
    extra = ("src0", 0.5, "x", 7, 8, "y", "z")
    documents = [(i, text, *extra) for i, text in rows]
    columns = "doc_id long, text string, source string, score double, predicted string, copies int, mix_rate int, _text string, `a.b` string"
    spark.createDataFrame(documents, columns).write.parquet(f"{tmp_path}/documents.parquet")
    spark.createDataFrame(labels, "doc_id long, quality int, toxic int").write.parquet(f"{tmp_path}/labels.parquet")
    spark.createDataFrame([(1, leaked)], "item_id long, text string").write.parquet(f"{tmp_path}/benchmark.parquet")

    docs = spark.read.parquet(f"{tmp_path}/documents.parquet")
    for number, (_, stage) in enumerate(corpus_pipeline.STAGES[:-1]):
        out = stage(spark, docs, str(tmp_path))
        assert out.columns == docs.columns
        out.write.parquet(f"{tmp_path}/{number}")
        docs = spark.read.parquet(f"{tmp_path}/{number}")
    kept = {r["doc_id"]: r["text"] for r in docs.collect()}
    assert len(kept.keys() & set(clean)) >= 0.97 * len(clean)
    assert 1000 not in kept and 1003 not in kept and len(kept[1002]) < len(dict(rows)[1002]) - 100
    assert sum(i in kept for i, quality, _ in labels if not quality) <= 3
    odd = [(None, f"{prose(40)} {leaked} {prose(40)}", *extra) for _ in range(6)]
    odd += [(None, prose(80), *extra) for _ in range(6)]
    spark.createDataFrame(odd, columns).write.mode("append").parquet(f"{tmp_path}/documents.parquet")
    result = corpus_pipeline.run(spark, str(tmp_path)).collect()
    without_id = [r["text"] for r in result if r["doc_id"] is None]
    assert without_id and not any(leaked[:-1] in text for text in without_id)
    assert all(tuple(r)[2:9] == extra and r["mix_copies"] > 0 and r["_mix_rate"] > 0 for r in result)
    mix = {r["doc_id"]: r["mix_copies"] for r in result if r["doc_id"] is not None}
    assert len(mix.keys() & set(clean)) >= 0.9 * len(clean) and mix.keys() <= kept.keys()


def test_empty_tables_give_an_empty_mix(spark, tmp_path):
    for name, columns in (("documents", "doc_id long, text string"), ("labels", "doc_id long, quality int, toxic int"), ("benchmark", "item_id long, text string")):
        spark.createDataFrame([], columns).write.parquet(f"{tmp_path}/{name}.parquet")
    assert corpus_pipeline.run(spark, str(tmp_path)).count() == 0

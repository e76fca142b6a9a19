"""Corpus lines, text features, hashing, the keyed split, the label dictionary and evaluation."""

from __future__ import annotations

from pyspark.ml.functions import array_to_vector
from pyspark.sql import functions as F

from newsprism.operators import classifier as clf
from newsprism.operators import corpus as cp
from newsprism.operators import features as feat
from newsprism.sources import corpus as src
from newsprism.sources import url_lists


def test_line_splitting_and_counts(spark):
    files = spark.createDataFrame(
        [
            ("corpus/fake/s/a.txt", "l1\r\n\nl3\rl4\n"),
            ("corpus/real/s/b.txt", ""),
            ("corpus/real/s/c.txt", "\n"),
            ("corpus/real/s/d.txt", "only"),
            ("other/s/e.txt", "x"),
        ],
        "path string, contents string",
    )
    lines = src.lines(files).orderBy("path", "line_no").collect()
    assert [(r["path"][-5:], r["line_no"], r["contents"]) for r in lines] == [
        ("a.txt", 1, "l1"), ("a.txt", 2, ""), ("a.txt", 3, "l3"), ("a.txt", 4, "l4"),
        ("c.txt", 1, ""), ("d.txt", 1, "only"),
    ]
    counts = {r["path"][-5:]: r["n_lines"] for r in src.documents(files).collect()}
    assert counts == {"a.txt": 4, "b.txt": 0, "c.txt": 1, "d.txt": 1}
    labeled = {r["label"] for r in src.labeled_lines(files).collect()}
    assert labeled == {"fake", "real"}


def test_a_large_file_is_numbered_over_its_splits(spark, tmp_path):
    lines = [f"line {i} " + "x" * (i % 50) if i % 7 else "" for i in range(5000)]
    (tmp_path / "long.1.txt").write_bytes("\r\n".join(lines[:2500]).encode() + b"\r" + "\n".join(lines[2500:]).encode() + b"\n")
    (tmp_path / "short + more.txt").write_text("http://a.example/\n\nlast")
    (tmp_path / "empty.txt").write_text("")
    before = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "10000b")
    try:
        found = url_lists.read_url_files(spark, str(tmp_path / "*.txt")).collect()
        assert spark.read.text(str(tmp_path / "long.1.txt")).rdd.getNumPartitions() > 5
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", before)
    assert [r["line"] for r in sorted(found, key=lambda r: r["line_no"]) if r["list_name"] == "long.1.txt"] == lines
    assert sorted(r["line_no"] for r in found if r["list_name"] == "long.1.txt") == list(range(1, 5001))
    assert sorted((r["line_no"], r["line"]) for r in found if r["list_name"] == "short + more.txt") == [(1, "http://a.example/"), (2, ""), (3, "last")]


def test_read_text_corpus_from_files(spark, tmp_path):
    (tmp_path / "fake").mkdir()
    (tmp_path / "fake" / "a.txt").write_bytes(b"l1\r\n\nl3\rl4\n")
    rows = src.read_text_corpus(spark, str(tmp_path / "fake" / "*.txt")).orderBy("line_no").collect()
    assert [r["contents"] for r in rows] == ["l1", "", "l3", "l4"]
    whole = src.read_text_corpus(spark, [str(tmp_path / "fake" / "*.txt")], unit="file").collect()
    assert whole[0]["contents"] == "l1\r\n\nl3\rl4\n"


def features_of(spark, texts):
    df = spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "id int, contents string")
    out = feat.bigrams(feat.remove_stop_words(feat.tokenize(df))).orderBy("id").collect()
    return [(r["words"], r["notstopwords"], r["ngrams"]) for r in out]


def test_tokens_stop_words_and_bigrams(spark):
    got = features_of(spark, ["The red fox runs", "fox and the hound", "Hi, the, World.", "x  y ", "the fox", "", "  ", None])
    assert got == [
        (["the", "red", "fox", "runs"], ["red", "fox", "runs"], ["red fox", "fox runs"]),
        (["fox", "and", "the", "hound"], ["fox", "hound"], ["fox hound"]),
        (["hi,", "the,", "world."], ["hi,", "the,", "world."], ["hi, the,", "the, world."]),
        (["x", "", "y"], ["x", "", "y"], ["x ", " y"]),
        (["the", "fox"], ["fox"], []),
        ([""], [""], []),
        ([], [], []),
        ([""], [""], []),
    ]


def test_hash_buckets_and_long_form(spark):
    df = spark.createDataFrame([(1, ["red fox", "fox runs", "a b", "é ü", "red fox"])], "id int, ngrams array<string>")
    long = feat.hashed_counts_long(feat.hashing_tf().transform(df), ["id"]).collect()
    assert sorted((r["bucket"], r["tf"]) for r in long) == [(2954, 1.0), (7288, 1.0), (7416, 2.0), (7458, 1.0)]


def test_keyed_split_is_disjoint_complete_and_partition_free(spark):
    df = spark.range(2000).select(F.concat(F.lit("corpus/fake/s/"), F.col("id").cast("string")).alias("path"))
    train, test = cp.train_test_split(df, F.col("path"))
    n_train, n_test = train.count(), test.count()
    assert n_train + n_test == 2000
    assert train.join(test, "path").count() == 0
    assert 0.75 < n_train / 2000 < 0.85
    again = {r["path"] for r in cp.train_test_split(df.repartition(7), F.col("path"))[1].collect()}
    assert again == {r["path"] for r in test.collect()}


def test_label_dictionary_orders_by_frequency_then_name(spark):
    for labels, expected in [
        (["fake", "fake", "fake", "real"], ["fake", "real"]),
        (["real", "real", "fake"], ["real", "fake"]),
        (["real", "fake"], ["fake", "real"]),
    ]:
        df = spark.createDataFrame([(x,) for x in labels], "label string")
        assert list(clf.label_dictionary(df).labels) == expected
        table = clf.label_index_table(df).orderBy("label_index").collect()
        assert [r["label"] for r in table] == expected


def test_prediction_table_finds_slots_by_label_and_evaluates(spark):
    rows = [("fake", [0.9, 0.1]), ("fake", [0.6, 0.4]), ("fake", [0.3, 0.7]), ("real", [0.2, 0.8])]
    df = spark.createDataFrame([(i, l, p) for i, (l, p) in enumerate(rows)], "id int, label string, p array<double>")
    labels = ["fake", "real"]
    scored = df.withColumn("probability", array_to_vector("p")).withColumn(
        "prediction", F.when(F.col("p")[0] >= F.col("p")[1], 0.0).otherwise(1.0)
    )
    table = clf.prediction_table(clf.decode(scored, labels), labels, ["id"]).orderBy("id").collect()
    assert [(r["prediction_label"], r["prob_real"], r["prob_fake"]) for r in table] == [
        ("fake", 0.1, 0.9), ("fake", 0.4, 0.6), ("real", 0.7, 0.3), ("real", 0.8, 0.2)
    ]
    swapped = clf.prediction_table(clf.decode(scored, ["real", "fake"]), ["real", "fake"], ["id"]).orderBy("id").first()
    assert (swapped["prob_real"], swapped["prob_fake"]) == (0.9, 0.1)
    metrics = clf.evaluate(clf.prediction_table(clf.decode(scored, labels), labels, ["id"])).first()
    assert (metrics["n"], metrics["n_correct"], metrics["accuracy"], metrics["test_error"]) == (4, 3, 0.75, 0.25)
    assert metrics["majority_rate"] == 0.75


def test_tf_idf_and_top_buckets(spark):
    long = spark.createDataFrame(
        [(1, 10, 2.0, True), (2, 10, 1.0, True), (2, 20, 1.0, True), (3, 30, 1.0, False)],
        "line int, bucket int, tf double, train boolean",
    )
    import math

    weighted = {(r["line"], r["bucket"]): r["tfidf"] for r in feat.tf_idf_long(long, F.col("train"), 3).collect()}
    assert math.isclose(weighted[(1, 10)], 2 * math.log(4 / 3))
    assert math.isclose(weighted[(2, 20)], math.log(4 / 2))
    assert math.isclose(weighted[(3, 30)], math.log(4))
    top = feat.top_buckets(feat.tf_idf_long(long, F.col("train"), 3).filter("train"), 1).collect()
    assert [(r["bucket"], r["rank"]) for r in top] == [(10, 1)]


def test_top_bigrams_spread_ranking_matches_a_plain_count(spark):
    words = [f"w{i % 37} w{(i * 7) % 11}" for i in range(3000)]
    df = spark.createDataFrame([("p", i, "fake" if i % 3 else "real", [w]) for i, w in enumerate(words)],
                               "path string, line_no int, label string, ngrams array<string>")
    got = {(r["label"], r["rank"]): (r["bigram"], r["n_occurrences"]) for r in cp.top_bigrams(df, 5).collect()}
    from collections import Counter

    for label, keep in (("fake", lambda i: i % 3 != 0), ("real", lambda i: i % 3 == 0)):
        counts = Counter(w for i, w in enumerate(words) if keep(i))
        expected = sorted(counts.items(), key=lambda kv: (-kv[1], kv[0]))[:5]
        assert [got[(label, k + 1)] for k in range(5)] == expected
    approx = {(r["label"], r["bigram"]): r["est_count"] for r in cp.approx_top_bigrams(df, 5, capacity=50).collect()}
    total = {"fake": 2000, "real": 1000}
    for (label, bigram), est in approx.items():
        true = Counter(w for i, w in enumerate(words) if (i % 3 != 0) == (label == "fake"))[bigram]
        assert true - total[label] / 51 <= est <= true


def test_url_list_files_strip_and_keep_repeats(spark, tmp_path):
    from newsprism.sources import url_lists

    (tmp_path / "a.example.0001.txt").write_bytes(
        "\ufeffhttp://a.example/x/ \r\n\t\n  http://a.example/x/\nhttp://a.example/y/#c".encode("utf-8")
    )
    rows = url_lists.urls(url_lists.read_url_files(spark, str(tmp_path / "*.txt"))).orderBy("line_no").collect()
    assert [(r["list_name"], r["line_no"], r["url"]) for r in rows] == [
        ("a.example.0001.txt", 1, "http://a.example/x/"),
        ("a.example.0001.txt", 3, "http://a.example/x/"),
        ("a.example.0001.txt", 4, "http://a.example/y/#c"),
    ]


def test_bigram_lines_count_repeated_rows_of_a_line_once(spark):
    rows = [
        ("f", 1, "fake", ["a b", "b a", "a b"]),
        ("f", 1, "fake", ["a b", "c d"]),
        ("f", 2, "fake", ["c d", "b a"]),
        ("f", 2, "real", ["a b"]),
        (None, 1, "real", ["a b", ""]),
        (None, 1, "real", ["", "a b"]),
        ("g", 1, "real", []),
        ("g", 2, "real", None),
        ("g", 3, None, ["a b", None, None]),
    ]
    lines = spark.createDataFrame(rows, "path string, line_no int, label string, ngrams array<string>")
    got = {tuple(r) for r in cp.bigram_document_frequency(lines, 1).collect()}
    assert got == {
        ("fake", "a b", 1, 3), ("fake", "b a", 2, 2), ("fake", "c d", 2, 2),
        ("real", "a b", 2, 3), ("real", "", 1, 2), (None, "a b", 1, 1), (None, None, 1, 2),
    }
    assert {tuple(r) for r in cp.bigram_document_frequency(lines).collect()} == {r for r in got if r[2] > 1}

"""URL parsing, resolution, canonical form, file names and domain tests."""

from __future__ import annotations

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from newsprism.functions import urls as U


def one(spark, expr, *values):
    df = spark.createDataFrame([tuple(values)], ",".join(f"c{i} string" for i in range(len(values))))
    return df.select(expr(*[F.col(f"c{i}") for i in range(len(values))]).alias("r")).first()["r"]


@pytest.mark.parametrize(
    "base,ref,expected",
    [
        ("http://a.example/x/y/", "../b/", "http://a.example/x/b/"),
        ("http://a.example/x/y", "z", "http://a.example/x/z"),
        ("http://a.example/x/y", "/z?q=1#f", "http://a.example/z?q=1#f"),
        ("http://a.example/x/y?q", "", "http://a.example/x/y?q"),
        ("http://a.example/x/y?q", "?r", "http://a.example/x/y?r"),
        ("http://a.example/x/y", "#frag", "http://a.example/x/y#frag"),
        ("https://a.example/x/", "//b.example/p", "https://b.example/p"),
        ("http://a.example", "p", "http://a.example/p"),
        ("http://a.example/a/b/c", "../../../../g", "http://a.example/g"),
        ("http://a.example/a/b/c", "./", "http://a.example/a/b/"),
        ("http://a.example/a/b/c", "..", "http://a.example/a/"),
        ("http://a.example/a/b/c", "mailto:x@y", "mailto:x@y"),
        ("http://a.example/a/b/c", "HTTP://B.example/./q/../r", "HTTP://B.example/r"),
    ],
)
def test_resolve_rfc3986(spark, base, ref, expected):
    assert one(spark, U.resolve_url, base, ref) == expected


@pytest.mark.parametrize(
    "url,expected",
    [
        ("http://A.example?b=2&a=#top", "http://a.example/?a=&b=2"),
        ("http://a.example/é x", "http://a.example/%C3%A9%20x"),
        ("HTTP://WWW.A.Example:8080/Path/?z=1&a=2&a=1", "http://www.a.example:8080/Path/?a=1&a=2&z=1"),
        ("http://a.example/x%20y/", "http://a.example/x%20y/"),
        ("http://a.example/?", "http://a.example/"),
        ("http://a.example/p?utm_source=x#c", "http://a.example/p?utm_source=x"),
    ],
)
def test_canonicalize(spark, url, expected):
    assert one(spark, U.canonicalize, url) == expected


@settings(max_examples=3, deadline=None)
@given(st.lists(st.text(alphabet="abcXYZ/.?&=#é %-_019", max_size=20), min_size=20, max_size=40))
def test_canonicalize_is_idempotent(spark, tails):
    df = spark.createDataFrame([("http://Host.example/" + t,) for t in tails], "u string")
    once = df.select(U.canonicalize(F.col("u")).alias("c1"))
    twice = once.select("c1", U.canonicalize(F.col("c1")).alias("c2"))
    assert twice.filter(F.col("c1") != F.col("c2")).count() == 0


def test_file_stem(spark):
    assert one(spark, U.file_stem, "http://a.example/x?y") == "http___a.example_x_y"
    assert one(spark, U.file_stem, "http://a.example/x/y") == "http___a.example_x_y"
    assert one(spark, U.file_stem, "http://a.example/é") == "http___a.example__"


def test_site_and_host(spark):
    assert one(spark, U.site_of, "http://WWW.A.Example:80/x") == "a.example"
    assert one(spark, U.host, "https://u@Sub.A.example:8/x") == "Sub.A.example"
    assert one(spark, U.origin, "HTTPS://A.Example/x") == "https://a.example"
    assert one(spark, U.path_and_query, "http://a.example") == "/"
    assert one(spark, U.path_and_query, "http://a.example/p?q=1#f") == "/p?q=1"


def test_host_allowed(spark):
    df = spark.createDataFrame(
        [("a.example",), ("m.a.example",), ("nota.example",), ("A.EXAMPLE",)], "h string"
    )
    kept = [
        r["h"]
        for r in df.filter(U.host_allowed(F.col("h"), F.array(F.lit("a.example"), F.lit(None)))).collect()
    ]
    assert sorted(kept) == ["A.EXAMPLE", "a.example", "m.a.example"]
    everything = df.filter(U.host_allowed(F.col("h"), F.lit(None).cast("array<string>"))).count()
    assert everything == 4

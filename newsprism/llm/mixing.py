"""Mixing documents to target domain weights with soft domain membership.

A labelled table teaches a word model which domain a text belongs to; every document then has a
posterior over the domains rather than one of them. Each document gets a nonnegative rate, as close
to one as possible, so that the expected tokens of each domain match its target. Such rates are
``max(0, 1 - p * price)`` with one price a domain. Newton steps find the prices; a step needs a few
sums per pair of domains over the corpus. Everything is DataFrame expressions.
"""

from __future__ import annotations

import uuid
import warnings

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from newsprism.session import shared_dir

BUCKETS = 1 << 14
#: How little a domain's price may add to its gap; it keeps prices finite where targets are out of reach.
_SLACK = 1e-6


def label_domains(labels: DataFrame) -> DataFrame:
    """Domains of labelled documents: toxic, clean or poor, in that order of precedence."""
    domain = F.when(F.col("toxic") == 1, "toxic").when(F.col("quality") == 1, "clean").when(F.col("quality") == 0, "poor")
    return labels.select("doc_id", domain.alias("domain")).where("doc_id is not null and domain is not null").distinct()


def _buckets(docs: DataFrame) -> DataFrame:
    word = F.explode(F.split(F.lower(F.coalesce("text", F.lit(""))), r"\s+"))
    return docs.select("doc_id", word.alias("word")).select("doc_id", F.pmod(F.hash("word"), F.lit(BUCKETS)).alias("bucket"))


def domain_posteriors(docs: DataFrame, domains: DataFrame, names: list[str], sample: int = 20_000) -> DataFrame:
    """(doc_id, n_tokens, p): each document's probability of every domain in ``names``.

    The word model is fitted on at most ``sample`` labelled documents, picked by a hash of their
    ids. Evidence is divided by the root of the text's length, which keeps memberships soft.
    """
    chosen = domains.where(F.col("domain").isin(names)).orderBy(F.xxhash64("doc_id"), "doc_id").limit(sample)
    labelled = docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id").select(F.col("domain").alias("doc_id"), "text")
    counts = _buckets(labelled).groupBy("bucket").pivot("doc_id", names).count().na.fill(0)
    totals = counts.agg(*[F.sum(F.col(f"`{n}`")).alias(n) for n in names]).first()
    weights = counts.select("bucket", *[F.log((F.col(f"`{n}`") + 0.5) / ((totals[n] or 0) + 0.5 * BUCKETS)).alias(f"w{i}") for i, n in enumerate(names)])
    plain = [F.lit(0.5 / ((totals[n] or 0) + 0.5 * BUCKETS)) for n in names]
    evidence = (
        _buckets(docs)
        .join(F.broadcast(weights), "bucket", "left")
        .groupBy("doc_id")
        .agg(F.count("*").alias("n_tokens"), *[F.sum(F.coalesce(f"w{i}", F.log(plain[i]))).alias(f"w{i}") for i in range(len(names))])
    )
    top = F.greatest(*[F.col(f"w{i}") for i in range(len(names))]) if len(names) > 1 else F.col("w0")
    scaled = [F.exp((F.col(f"w{i}") - top) / F.sqrt("n_tokens")) for i in range(len(names))]
    return evidence.select("doc_id", "n_tokens", F.array(*scaled).alias("e")).select(
        "doc_id", "n_tokens", F.transform("e", lambda x: x / F.aggregate("e", F.lit(0.0), lambda a, b: a + b)).alias("p")
    )


def rate(posterior: Column, prices: np.ndarray) -> Column:
    """The rate of a document: one less the prices of its domains, never below zero."""
    return F.greatest(F.lit(0.0), F.lit(1.0) - sum((posterior[i] * float(x) for i, x in enumerate(prices)), F.lit(0.0)))


def fit_prices(soft: DataFrame, weights: list[float], main_rate: float, tolerance: float) -> tuple[np.ndarray, float]:
    """Prices of the domains, and the largest gap left between a domain's tokens and its target.

    Gaps are shares of the wanted mix. Newton steps on the convex dual problem go on until all gaps
    are within ``tolerance``, or until the gradient proves that they are within a tenth of it from
    the least possible ones: then no rates reach the targets.
    """
    k = len(weights)
    pairs = [(i, j) for i in range(k) for j in range(i, k)]

    def sums(prices: np.ndarray) -> tuple[float, np.ndarray, np.ndarray]:
        """Squared rates, tokens by domain, and tokens by pair of domains where rates are positive."""
        p, n, r = F.col("p"), F.col("n_tokens"), F.col("r")
        found = soft.select("n_tokens", "p", rate(p, prices).alias("r")).where("r > 0").agg(
            F.sum(n * r * r), *[F.sum(n * r * p[i]) for i in range(k)], *[F.sum(n * p[i] * p[j]) for i, j in pairs]
        ).first()
        found = np.array([x or 0.0 for x in found], float)
        both = np.zeros((k, k))
        for (i, j), x in zip(pairs, found[1 + k :]):
            both[i, j] = both[j, i] = x
        return found[0], found[1 : 1 + k], both

    prices = np.zeros(k)
    squares, now, both = sums(prices)
    if not squares:
        return prices, 0.0
    main = int(np.argmax(weights))
    wanted = main_rate * max(now[main], 1.0) * np.array(weights) / weights[main]
    total = wanted.sum()
    cost = squares / 2
    while True:
        gap = float(np.abs(now - wanted).max() / total)
        slope = wanted - now + _SLACK * total * prices
        if gap <= tolerance or np.abs(slope).max() <= tolerance / 10 * total:
            return prices, gap
        step = -np.linalg.solve(both + _SLACK * total * np.eye(k), slope)
        length = 1.0
        while True:
            tried = prices + length * step
            squares, now, both = sums(tried)
            new = squares / 2 + wanted @ tried + _SLACK * total * (tried @ tried) / 2
            if new <= cost + 1e-4 * length * (slope @ step):
                break
            length /= 4
            if length < 1e-9:
                raise ArithmeticError(f"The rates of the mix cannot be fitted more closely than {gap:.4f}")
        prices, cost = tried, new


def mix_to_targets(
    docs: DataFrame, domains: DataFrame, targets: dict[str, float], main_rate: float = 1.05, tolerance: float = 0.002
) -> DataFrame:
    """Fit document rates whose expected domain tokens match the target weights.

    The domain with the largest weight is used ``main_rate`` times on average, which sets the size
    of the mix. Returns (doc_id, n_tokens, posterior, rate, copies, gap): ``copies`` rounds the rate
    up or down by a hash of the id, so that its mean is the rate. ``gap`` is the same in all rows:
    the largest difference between a domain's tokens and its target, as a share of the mix. Above
    ``tolerance`` the targets are out of reach of these documents, and a warning says so. Rows that
    share an id are one document; null ids too. An empty table gives an empty mix.
    """
    spark, names = docs.sparkSession, sorted(targets)
    path = f"{shared_dir(spark)}/mixing-{uuid.uuid4().hex}"
    domain_posteriors(docs, domains, names).write.parquet(path)
    soft = spark.read.schema("doc_id long, n_tokens long, p array<double>").parquet(path)
    prices, gap = fit_prices(soft, [targets[n] for n in names], main_rate, tolerance)
    if gap > tolerance:
        warnings.warn(f"These documents cannot be mixed to the target weights; a domain misses its target by {gap:.1%} of the mix")
    chance = F.pmod(F.xxhash64("doc_id"), F.lit(1 << 20)) / (1 << 20)
    return (
        soft.withColumn("rate", rate(F.col("p"), prices))
        .withColumn("copies", F.floor(F.col("rate") + chance).cast("int"))
        .withColumn("gap", F.lit(gap))
        .withColumnRenamed("p", "posterior")
    )

"""Text scoring with a log-bilinear language model.

The model predicts each token from the two before it. Words that are frequent enough are units of
their own; all others share units by their ending, and their smoothed frequency picks the word
within the unit. The number of units grows with the square root of the corpus, and every token is
a training example.

Training is spread over the cluster: every task improves the model on its own texts, and each
row of the model becomes the average of the tasks that changed it, weighted by how often they met it.
"""

from __future__ import annotations

import math
import uuid
import zlib
from collections import Counter
from collections.abc import Iterator
from itertools import chain, pairwise, repeat

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from newsprism.llm.log_bilinear import SIZE, LogBilinear
from newsprism.llm.text import WordCodes, byte_texts, held_out, in_slices, space_words
from newsprism.session import shared_dir

END = b"\n"
#: Words at least this fraction of all training tokens have their counts sent to every task.
FREQUENT = 1 / 500_000
#: Learning rate of each round of training, after which the tasks' models are averaged. Rounds share the texts.
RATES = (0.3, 0.1)
_SLICE = 100_000
#: Tokens predicted at once.
_PREDICTED = 16_384


def word_counts(docs: DataFrame) -> DataFrame:
    """(word, n) over all texts, one end token a text; counted within tasks before the shuffle."""

    def rows(found: Counter) -> pa.RecordBatch:
        return pa.record_batch([pa.array(found, pa.binary()), pa.array(found.values(), pa.int64())], names=["word", "n"])

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found: Counter = Counter()
        for batch in batches:
            for text in byte_texts(batch):
                found.update(space_words(text))
                found[END] += 1
                if len(found) > 100_000:
                    yield rows(found)
                    found = Counter()
        if found:
            yield rows(found)

    return docs.select("text").mapInArrow(count, "word binary, n long").groupBy("word").agg(F.sum("n").alias("n"))


class Vocabulary:
    """Units of words: own ones for words with at least a quarter of the square root of all tokens.

    There are at most four times that square root of them. Other words share units by their last
    three bytes, one such unit for every four own ones, 64 at least.
    """

    def __init__(self, counts: DataFrame, tokens: int, frequent: dict[bytes, int]):
        own = {w: n for w, n in frequent.items() if n >= math.sqrt(tokens) / 4} or {END: 0}
        own.setdefault(END, 0)
        self.endings = max(64, len(own) // 4)
        ending = (F.crc32(F.substring("word", -3, 3)) % self.endings).alias("ending")
        shared = counts.where(~F.col("word").isin([bytearray(w) for w in own])) if len(own) < 100 else counts
        sums = {r[0]: [r[1], r[2]] for r in shared.groupBy(ending).agg(F.sum("n"), F.count("*")).collect()}
        if shared is counts:
            for word, n in own.items():
                if n:
                    of = sums[zlib.crc32(word[-3:]) % self.endings]
                    of[0], of[1] = of[0] - n, of[1] - 1
        sizes = [sums.get(e, (0, 0)) for e in range(self.endings)]
        masses = np.array([*own.values(), *(n for n, _ in sizes)], float) + 0.5
        order = np.argsort(-masses, kind="stable")
        number = np.empty(len(masses), np.int64)
        number[order] = np.arange(len(masses))
        self.masses = masses[order]
        self.own = dict(zip(own, number.tolist()))
        self.by_ending = number[len(own) :].tolist()
        #: Log10 of what a unit's words share: their smoothed counts add up to it, an unseen word's included.
        self.within = np.full(len(masses), np.nan)
        self.within[number[len(own) :]] = [math.log10(n + words + 1) for n, words in sizes]

    def unit(self, word: bytes) -> int:
        found = self.own.get(word)
        return self.ending_unit(word[-3:]) if found is None else found

    def ending_unit(self, ending: bytes) -> int:
        """The unit that words with these last three bytes share."""
        return self.by_ending[zlib.crc32(ending) % self.endings]


def examples(docs: DataFrame, words: Vocabulary) -> DataFrame:
    """The units of all tokens, packed in rows with the round that learns from them; each text begins with -1 twice."""

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        codes, held, turn = WordCodes(words.unit), [], 0
        for batch in batches:
            for text in byte_texts(batch):
                held += -1, -1
                held += map(codes.__getitem__, space_words(text))
                held.append(codes[END])
                if len(held) > _SLICE:
                    yield packed(held, turn)
                    held, turn = [], turn + 1
        if held:
            yield packed(held, turn)

    def packed(held: list[int], turn: int) -> pa.RecordBatch:
        return pa.record_batch([pa.array([np.array(held, np.int32).tobytes()], pa.binary()), pa.array([turn % len(RATES)], pa.int32())], names=["units", "round"])

    return docs.select("text").mapInArrow(pack, "units binary, round int")


def trigrams(units: bytes, end: int) -> np.ndarray:
    """Each token's unit after the two before it, a row each; a text begins after two ends."""
    found = np.frombuffer(units, np.int32)
    at = np.flatnonzero(found >= 0)
    found = np.where(found < 0, end, found)
    return np.column_stack([found[at - 2], found[at - 1], found[at]])


def train(packed: DataFrame, model: LogBilinear, end: int) -> np.ndarray:
    """The rows of a model trained on packed examples; ``end`` is the unit of an end."""
    rows = model.start()
    names = [f"v{i}" for i in range(SIZE + 1)]
    for number, rate in enumerate(RATES):

        def improve(batches: Iterator[pd.DataFrame], start: np.ndarray = rows, rate: float = rate) -> Iterator[pd.DataFrame]:
            own, seen, met = start.copy(), np.full(start.shape, 1e-4, np.float32), np.zeros(len(start))
            for batch in batches:
                for units in batch["units"]:
                    some = np.random.default_rng(5).permutation(trigrams(units, end))
                    model.train(own, some, rate, seen)
                    used = some[:, 0], some[:, 1], model.units + some[:, 2], model.first_class + some[:, 2] // model.width
                    met += np.bincount(np.concatenate(used), minlength=len(met))
            changed = np.flatnonzero((own != start).any(1))
            # Rows met only as alternatives count little, so that tasks with real examples decide.
            weight = met[changed] + 0.01
            weight[changed >= model.place] = met.sum() + 1
            out = pd.DataFrame((own - start)[changed].astype(float) * weight[:, None], columns=names)
            yield out.assign(row=changed, weight=weight)

        schema = ", ".join(f"{n} double" for n in names) + ", row long, weight double"
        changes = packed.where(F.col("round") == number).select("units").mapInPandas(improve, schema)
        total = changes.groupBy("row").agg(*[(F.sum(n) / F.sum("weight")).cast("float").alias(n) for n in names]).toArrow()
        rows = rows.copy()
        rows[total["row"].to_numpy()] += np.column_stack([total[n].to_numpy() for n in names])
    return rows


def score_documents(docs: DataFrame) -> DataFrame:
    """Score every whole text with a model of the texts outside the held-out fold.

    Returns (doc_id, held_out, n_tokens, n_known, train_tokens, base_score, score); scores are
    log10 probabilities, ``base_score`` of a smoothed unigram model. A null or empty text is one
    end token. Rows that share an id are scored as parts of one document. An empty table gives an
    empty result. Long texts are scored in slices.
    """
    spark = docs.sparkSession
    texts = docs.select("doc_id", held_out(F.col("doc_id"), 7).alias("held_out"), "text")
    training = texts.where("not held_out")
    folder = f"{shared_dir(spark)}/language-model-{uuid.uuid4().hex}"
    word_counts(training).write.parquet(f"{folder}/counts")
    counts = spark.read.schema("word binary, n long").parquet(f"{folder}/counts")
    tokens, distinct = counts.agg(F.coalesce(F.sum("n"), F.lit(0)), F.count("*")).first()
    common = counts.where(F.col("n") >= max(1, tokens * FREQUENT)).toArrow()
    frequent = dict(zip(common["word"].to_pylist(), common["n"].to_pylist()))
    words = Vocabulary(counts, tokens, frequent)
    model = LogBilinear(words.masses)
    examples(training, words).write.parquet(f"{folder}/examples")
    rows = train(spark.read.schema("units binary, round int").parquet(f"{folder}/examples"), model, words.unit(END))
    floor = math.log10(tokens + distinct + 1)

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        place = {w: i for i, w in enumerate(frequent)}
        logs = np.log10(np.array([*frequent.values(), 0]) + 1.0)
        units = np.array([*map(words.unit, frequent), 0])
        endings = WordCodes(words.ending_unit)
        for batch in batches:
            sizes = pc.binary_length(batch["text"]).fill_null(0).to_numpy()
            for some in in_slices(sizes, _SLICE):
                part = batch.slice(some.start, some.stop - some.start)
                split = [[END, END, *found, END] for found in map(space_words, byte_texts(part))]
                all_tokens = [*chain.from_iterable(split)]
                at = np.fromiter(map(place.get, all_tokens, repeat(len(place))), np.int64, len(all_tokens))
                unit, rare = units[at], np.flatnonzero(at == len(place))
                rare_words = [all_tokens[i] for i in rare.tolist()]
                unit[rare] = [endings[w[-3:]] for w in rare_words]
                chance = np.zeros(len(at))
                for lo in range(2, len(at), _PREDICTED):
                    hi = min(lo + _PREDICTED, len(at))
                    chance[lo:hi] = model.log_probabilities(rows, unit[lo - 2 : hi - 2], unit[lo - 1 : hi - 1], unit[lo:hi])
                chance = chance / math.log(10) + np.where(np.isnan(words.within[unit]), 0, logs[at] - words.within[unit])
                end = np.cumsum([len(t) for t in split])
                begin = np.append(0, end[:-1])
                chance[begin] = chance[begin + 1] = 0  # the two ends before a text are no tokens of it
                base = logs[at]
                base[begin] = base[begin + 1] = 0
                of_text = np.searchsorted(rare, np.append(begin, len(at)))
                size, n_rare = end - begin - 2, np.diff(of_text)
                counted = [Counter(rare_words[lo:hi]) for lo, hi in pairwise(of_text.tolist())]
                ids, held = part["doc_id"], part["held_out"]
                names = [END + str(i).encode() for i in ids.to_pylist()]
                sums = np.add.reduceat(base, begin) - size * floor, np.add.reduceat(chance, begin)
                yield pa.record_batch([ids, held, pa.array(names, pa.binary()), np.ones(len(size), np.int64), size, size - n_rare, *sums], names=columns)
                number = np.repeat(np.arange(len(split)), [len(c) for c in counted])
                if len(number):
                    alone = pa.array(chain.from_iterable(counted), pa.binary()), pa.array(chain.from_iterable(c.values() for c in counted), pa.int64())
                    none = np.zeros(len(number), np.int64)
                    yield pa.record_batch([ids.take(number), held.take(number), *alone, none, none, none.astype(float), none.astype(float)], names=columns)

    schema = "doc_id long, held_out boolean, word binary, k long, n_tokens long, n_known long, base double, model double"
    columns = [column.split()[0] for column in schema.split(", ")]
    parts = texts.mapInArrow(score, schema)
    rare = counts.where(F.col("n") < max(1, tokens * FREQUENT))
    seen = F.col("k") * F.log10(F.coalesce("n", F.lit(0)) + 1)
    return (
        parts.join(rare, "word", "left")
        .groupBy("doc_id", "held_out")
        .agg(
            F.sum("n_tokens").alias("n_tokens"),
            F.sum(F.col("n_known") + F.when(F.col("n").isNotNull(), F.col("k")).otherwise(0)).alias("n_known"),
            F.lit(tokens).cast("long").alias("train_tokens"),
            F.sum(F.col("base") + seen).alias("base_score"),
            F.sum(F.col("model") + seen).alias("score"),
        )
    )

"""Removal of passages that an earlier document already holds, with suffix arrays.

A byte goes when a 50-byte window over it also occurs in a document with a smaller id. Windows are
compared in four steps, each shuffling packed arrays rather than a row per position:

1. Every window names the smallest hashed 28-byte string in it as its seed, so equal windows have
   equal seeds at the same place. Windows next to each other mostly share a seed; together they
   are a context.
2. Contexts meet by seed. One that is equal to a context of an earlier document is covered whole.
3. Where first occurrences of different contexts share a seed, windows may still agree in part.
   Those of them that hold a window whose code occurs again are joined into one sequence, the seed
   as a single symbol, whose suffix array brings equal windows together. A seed with very many such contexts, such as a footer line under
   different texts, is split first: its windows are dealt out by a code of all their bytes, and
   suffix arrays only see windows whose code occurs more than once.
4. The covered ranges of a document are merged and cut out.

Documents meet their results in parts by a hash of the id; all parts grow with the setting
``spark.sql.shuffle.partitions``.
"""

from __future__ import annotations

import hashlib
import uuid
from collections.abc import Iterable, Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import zstandard
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from newsprism.llm.packing import joined_arrays, packed, split_by_part, unpacked
from newsprism.llm.suffix_array import suffix_order
from newsprism.llm.text import byte_texts, in_slices, text_bytes
from newsprism.session import shared_dir

WINDOW, SEED = 50, 28
_U = np.uint64
_BASE = 0x9E3779B97F4A7C15
_PLACE = _U((1 << 28) - 1)
_BYTES = np.random.default_rng(1).integers(0, 2**64, 256, dtype=_U)
#: Bytes of text dealt out at once, bytes hashed at once, and symbols of one suffix array.
_BATCH, _HASHED, _SYMBOLS = 1 << 20, 1 << 17, 200_000
#: Open contexts of one seed that are compared in one suffix array.
_CONTEXTS = 4_000
#: Parts that a task of a shuffle works through one after another; a worker holds one at a time.
_PARTS = 2
_WHOLE, _OPEN, _SPLIT = 0, 1, 2


def _powers(base: int, n: int) -> np.ndarray:
    out = np.full(n, base, _U)
    out[0] = 1
    return np.multiply.accumulate(out)


def contexts(texts: list[bytes]) -> tuple[np.ndarray, ...]:
    """Contexts of some texts: seed code, context code, text number, first and last window, seed place.

    Windows and places count from the start of their text. Texts shorter than a window have none.
    A few texts are hashed at a time, so that the arrays stay small.
    """
    found = []
    for some in in_slices(np.array([len(t) for t in texts]), _HASHED):
        seed, code, number, *places = _hashed_contexts(texts[some])
        found.append((seed, code, number + some.start, *places))
    return tuple(map(np.concatenate, zip(*found)))


def _hashed_contexts(texts: list[bytes]) -> tuple[np.ndarray, ...]:
    sizes = np.array([len(t) for t in texts])
    raw = np.frombuffer(b"".join(texts), np.uint8)
    none = np.empty(0, np.int64)
    if len(raw) < WINDOW:
        return np.empty(0, _U), np.empty(0, _U), none, none, none, none
    coded = _BYTES[raw]
    seeds, power, length, base = np.zeros(len(raw) - SEED + 1, _U), coded, 1, _BASE
    done = 0
    while done < SEED:  # a string's code from those of its parts with lengths of powers of two
        if SEED & length:
            seeds = seeds * _U(base) + power[done : done + len(seeds)]
            done += length
        power = power[:-length] * _U(base) + power[length:]
        base, length = base * base % 2**64, 2 * length
    seeds = (seeds ^ (seeds >> _U(29))) * _U(0xBF58476D1CE4E5B9)
    seeds ^= seeds >> _U(32)
    least = (seeds & ~_PLACE) | np.arange(len(seeds), dtype=_U)
    width, length = WINDOW - SEED + 1, 1
    while 2 * length <= width:
        least = np.minimum(least[:-length], least[length:])
        length *= 2
    least = np.minimum(least[: len(least) - (width - length)], least[width - length :])
    at = (least & _PLACE).astype(np.int64)
    text = np.repeat(np.arange(len(texts), dtype=np.int32), sizes)
    del power, least
    whole = text[: len(at)] == text[WINDOW - 1 :]
    first = np.flatnonzero(np.append(True, (at[1:] != at[:-1]) | (text[1 : len(at)] != text[: len(at) - 1]) | (whole[1:] != whole[:-1])))
    last = np.append(first[1:], len(at)) - 1
    first, last = first[whole[first]], last[whole[first]]
    seed = at[first]
    sums = np.zeros(len(raw) + 1, _U)
    np.cumsum(coded * _powers(pow(_BASE, -1, 2**64), len(raw)), out=sums[1:])
    code = (sums[last + WINDOW] - sums[first]) * _powers(_BASE, len(raw))[first]
    code = (code ^ (code >> _U(31))) * _U(0x94D049BB133111EB) + ((seed - first) * 64 + last - first).astype(_U)
    number = text[first].astype(np.int64)
    begin = (np.cumsum(sizes) - sizes)[number]
    return seeds[seed], code, number, first - begin, last - begin, seed - begin


def _batches(ids: list[int], texts: Iterable[bytes]) -> Iterator[tuple[np.ndarray, list[bytes]]]:
    held, size = [], 0
    for pair in zip(ids, texts):
        held.append(pair)
        size += len(pair[1])
        if size >= _BATCH or len(held) == 60_000:
            yield np.array([h[0] for h in held], np.int64), [h[1] for h in held]
            held, size = [], 0
    if held:
        yield np.array([h[0] for h in held], np.int64), [h[1] for h in held]


def _part(ids: np.ndarray, parts: int) -> np.ndarray:
    mixed = ids.astype(np.int64).view(_U) * _U(_BASE)
    return ((mixed >> _U(33)) % _U(parts)).astype(np.int64)


def _with_repeated_codes(blocks: list[tuple[int, int, int, int, bytes]]) -> list[tuple[int, int, int, int, bytes]]:
    """The contexts with a window whose code occurs again; the others hold no window of another context."""
    raw = np.frombuffer(b"".join(b[4] for b in blocks), np.uint8)
    if not len(raw):
        return []
    block = np.repeat(np.arange(len(blocks)), [len(b[4]) for b in blocks])
    sums = np.append(_U(0), np.cumsum(_BYTES[raw] * _powers(pow(_BASE, -1, 2**64), len(raw))))
    at = np.flatnonzero(block[: 1 - WINDOW] == block[WINDOW - 1 :])
    code = (sums[at + WINDOW] - sums[at]) * _powers(_BASE, len(raw))[at]
    order = np.argsort(code)
    same = code[order[1:]] == code[order[:-1]]
    return [blocks[i] for i in np.unique(block[at[np.append(order[1:][same], order[:-1][same])]])]


def _equal_windows(blocks: list[tuple[int, int, int, int, bytes]]) -> list[tuple[int, int, int]]:
    """Covered windows (id, first, last) among contexts (seed number, id, first window, seed offset, bytes)."""
    blocks = _with_repeated_codes(blocks)
    if not blocks:
        return []
    span = WINDOW - SEED + 1
    symbols, ids, places = [], [], []
    for seed, doc_id, first, offset, data in blocks:
        symbols += data[:offset]
        symbols.append(300 + seed)
        symbols += data[offset + SEED :]
        symbols.append(-1)
        windows = len(data) - WINDOW + 1
        ids += [doc_id] * windows + [0] * (len(data) - SEED + 2 - windows)
        places += [*range(first, first + windows)] + [-1] * (len(data) - SEED + 2 - windows)
    ids, places = np.array(ids, np.int64), np.array(places, np.int64)
    order = suffix_order(np.array(symbols, np.int64), span)
    order = order[places[order] >= 0]
    views = np.lib.stride_tricks.sliding_window_view(np.array(symbols + [-1] * span, np.int32), span)
    new = np.append(True, np.concatenate([(views[a[1:]] != views[a[:-1]]).any(1) for a in [order]]))
    start = np.flatnonzero(new)
    least = np.repeat(np.minimum.reduceat(ids[order], start), np.diff(np.append(start, len(order))))
    covered = order[ids[order] > least]
    return list(zip(ids[covered].tolist(), places[covered].tolist(), places[covered].tolist()))


def distinct_windows(raw: np.ndarray, at: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The different windows that start at some places: bytes, codes, and the number of each place's window."""
    windows = np.ascontiguousarray(np.lib.stride_tricks.sliding_window_view(raw, WINDOW)[at])
    _, first, number = np.unique(windows.view(f"V{WINDOW}").ravel(), return_index=True, return_inverse=True)
    code = (_BYTES[windows[first]] * _powers(_BASE, WINDOW)).sum(1, dtype=_U)
    return windows[first], (code ^ (code >> _U(31))) * _U(0x94D049BB133111EB), number


def equal_windows(windows: np.ndarray, code: np.ndarray) -> np.ndarray:
    """A class number for each window; equal windows, which have equal codes, share it."""
    kind = np.arange(len(windows))
    order = np.argsort(code, kind="stable")
    new = np.append(True, code[order][1:] != code[order][:-1])[: len(order)]
    size = np.diff(np.append(np.flatnonzero(new), len(order)))
    again = np.repeat(size > 1, size)
    order, new = order[again], new[again]
    starts, begin = np.flatnonzero(new), 0
    while begin < len(order):
        later = starts[starts >= begin + _SYMBOLS // WINDOW]
        end = int(later[0]) if len(later) else len(order)
        some = order[begin:end]
        text = np.full((len(some), WINDOW + 1), -1, np.int64)
        text[:, :WINDOW] = windows[some]
        ranked = suffix_order(text.ravel(), WINDOW)
        ranked = some[ranked[ranked % (WINDOW + 1) == 0] // (WINDOW + 1)]
        fresh = np.append(True, (windows[ranked[1:]] != windows[ranked[:-1]]).any(1))
        kind[ranked] = ranked[np.flatnonzero(fresh)][np.cumsum(fresh) - 1]
        begin = end
    return kind


def covered_ranges(docs: DataFrame, parts: int, most: int = _CONTEXTS) -> DataFrame:
    """Ranges of covered windows, packed by document part: (part, id, first, last).

    Seeds are taken from the texts as they are; packed ones would keep a second Python worker busy.
    """
    spark = docs.sparkSession
    folder = f"{shared_dir(spark)}/suffix-dedup-{uuid.uuid4().hex}"

    def seeds(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for ids, texts in _batches(batch["id"].to_pylist(), map(text_bytes, byte_texts(batch))):
                seed, code, number, *_ = contexts(texts)
                begin = np.searchsorted(number, np.arange(len(texts)))
                turn = (np.arange(len(number)) - begin[number]).astype(np.int32)
                code = code.view(np.uint8).reshape(-1, 8)[:, :6]  # 48 bits, compared among equal seeds only
                out = []
                for part, seeds_, codes, at in split_by_part((seed % _U(parts)).astype(np.int64), (seed >> _U(32)).astype(np.uint32), code, np.arange(len(seed))):
                    at = np.frombuffer(at, np.int64)
                    used, place = np.unique(number[at], return_inverse=True)
                    out.append((part, seeds_, codes, packed(place), packed(turn[at]), ids[used].tobytes()))
                if out:
                    yield pa.record_batch(list(map(pa.array, zip(*out))), names=["part", "seed", "code", "number", "turn", "ids"])

    def meet(rows: pd.DataFrame) -> pd.DataFrame:
        seed, short = joined_arrays(rows["seed"], np.uint32), joined_arrays(rows["code"], np.uint8).reshape(-1, 6)
        code = np.pad(short, ((0, 0), (0, 2))).view(_U).ravel()
        turn = np.concatenate([unpacked(t) for t in rows["turn"]]).astype(np.int32)
        ids = np.concatenate([np.frombuffer(i, np.int64)[unpacked(n)] for i, n in zip(rows["ids"], rows["number"])])
        order = np.lexsort((ids, code, seed))
        seed, code, turn, ids = seed[order], code[order], turn[order], ids[order]
        new_seed = np.append(True, seed[1:] != seed[:-1])
        context = np.flatnonzero(new_seed | np.append(True, code[1:] != code[:-1]))
        least = ids[context]
        earliest = np.repeat(least, np.diff(np.append(context, len(ids))))
        group = np.flatnonzero(new_seed[context])
        mixed = np.minimum.reduceat(least, group) != np.maximum.reduceat(least, group)
        mixed = np.repeat(mixed, np.diff(np.append(np.flatnonzero(new_seed), len(ids))))
        whole = ids > earliest
        used = whole | mixed
        seeds_ = np.flatnonzero(new_seed)
        many = np.repeat(np.add.reduceat(~whole, seeds_, dtype=np.int64) > most, np.diff(np.append(seeds_, len(ids))))
        kind = np.where(whole, _WHOLE, np.where(many, _SPLIT, _OPEN)).astype(np.uint8)
        found = split_by_part(_part(ids[used], parts), ids[used], turn[used], kind[used])
        return pd.DataFrame(found, columns=["part", "id", "turn", "kind"])

    def split(of: np.ndarray, data: list[bytes], number: np.ndarray, first: np.ndarray, last: np.ndarray) -> Iterator[tuple]:
        """Rows with the windows of some contexts, each different window once."""
        raw, sizes = np.frombuffer(b"".join(data), np.uint8), np.array([len(t) for t in data])
        begin, count = np.cumsum(sizes) - sizes, last - first + 1
        text = np.repeat(number, count)
        place = np.arange(count.sum()) - np.repeat(np.cumsum(count) - count - first, count)
        for lo in range(0, len(place), 100_000):
            text_, place_ = text[lo : lo + 100_000], place[lo : lo + 100_000]
            windows, code, window = distinct_windows(raw, begin[text_] + place_)
            for p, ids, places, which in split_by_part((code % _U(parts)).astype(np.int64)[window], of[text_], place_, window):
                used, which = np.unique(np.frombuffer(which, np.int64), return_inverse=True)
                yield _SPLIT, p, ids, places, b"", code[used].tobytes(), which.astype(np.int64).tobytes(), windows[used].tobytes()

    def locate(texts: pd.DataFrame, marks: pd.DataFrame) -> pd.DataFrame:
        out = []
        if len(marks) and len(texts):
            ids, turn, kinds = joined_arrays(marks["id"], np.int64), joined_arrays(marks["turn"], np.int32), joined_arrays(marks["kind"], np.uint8)
            order = np.argsort(ids, kind="stable")
            ids, turn, kinds = ids[order], turn[order], kinds[order]
            wanted = texts[texts["id"].isin(ids)]
            for of, data in _batches(wanted["id"].tolist(), map(zstandard.decompress, wanted["text"])):
                seed, _, number, first, last, place = contexts(data)
                begin = np.searchsorted(number, np.arange(len(data) + 1))
                lo, hi = np.searchsorted(ids, of), np.searchsorted(ids, of, "right")
                pick = np.concatenate([begin[i] + turn[lo[i] : hi[i]] for i in range(len(of))])
                kind = np.concatenate([kinds[lo[i] : hi[i]] for i in range(len(of))])
                done, open_, many = pick[kind == _WHOLE], pick[kind == _OPEN], pick[kind == _SPLIT]
                part = _part(of[number[done]], parts)
                out += [(_WHOLE, p, i, a, b, b"", b"", b"") for p, i, a, b in split_by_part(part, of[number[done]], first[done], last[done])]
                if len(many):
                    out += split(of, data, number[many], first[many], last[many])
                for p, at in split_by_part((seed[open_] % _U(parts)).astype(np.int64), open_):
                    at = np.frombuffer(at, np.int64)
                    text = b"".join(data[number[i]][first[i] : last[i] + WINDOW] for i in at)
                    out.append((_OPEN, p, of[number[at]].tobytes(), first[at].tobytes(), last[at].tobytes(), seed[at].tobytes(), (place - first)[at].tobytes(), text))
        return pd.DataFrame(out, columns=["kind", "part", "id", "first", "last", "seed", "offset", "text"])

    def compare(rows: pd.DataFrame) -> pd.DataFrame:
        ids, first, last, offset = (joined_arrays(rows[c], np.int64) for c in ("id", "first", "last", "offset"))
        seed, text = joined_arrays(rows["seed"], _U), b"".join(rows["text"])
        end = np.cumsum(last - first + WINDOW)
        begin = end - (last - first + WINDOW)
        order = np.argsort(seed, kind="stable")
        fresh = np.append(True, seed[order][1:] != seed[order][:-1])
        found, blocks, size = [], [], 0
        for i, new, number in zip(order.tolist(), fresh, np.cumsum(fresh).tolist()):
            if new and size > _SYMBOLS:
                found += _equal_windows(blocks)
                blocks, size = [], 0
            data = text[begin[i] : end[i]]
            blocks.append((number, int(ids[i]), int(first[i]), int(offset[i]), data))
            size += len(data) - SEED
        found += _equal_windows(blocks)
        ids, first, last = np.array(found, np.int64).reshape(-1, 3).T
        return pd.DataFrame(split_by_part(_part(ids, parts), ids, first, last), columns=["part", "id", "first", "last"])

    def compare_split(rows: pd.DataFrame) -> pd.DataFrame:
        ids, first = joined_arrays(rows["id"], np.int64), joined_arrays(rows["first"], np.int64)
        code, windows = joined_arrays(rows["seed"], _U), joined_arrays(rows["text"], np.uint8).reshape(-1, WINDOW)
        before = np.cumsum([0, *(len(c) // 8 for c in rows["seed"])])
        window = np.concatenate([np.frombuffer(w, np.int64) + b for w, b in zip(rows["offset"], before)])
        kind = equal_windows(windows, code)[window]
        least = np.full(len(windows), 2**63 - 1)
        np.minimum.at(least, kind, ids)
        gone = ids > least[kind]
        return pd.DataFrame(split_by_part(_part(ids[gone], parts), ids[gone], first[gone], first[gone]), columns=["part", "id", "first", "last"])

    marks = (
        docs.select(_known_id(), "text").mapInArrow(seeds, "part long, seed binary, code binary, number binary, turn binary, ids binary")
        .groupBy("part").applyInPandas(meet, "part long, id binary, turn binary, kind binary")
    )
    located = "kind int, part long, id binary, first binary, last binary, seed binary, offset binary, text binary"
    packed_documents(docs, parts).groupBy("part").cogroup(marks.groupBy("part")).applyInPandas(locate, located).write.parquet(f"{folder}/located")
    found = spark.read.schema(located).parquet(f"{folder}/located")
    ranges = "part long, id binary, first binary, last binary"
    return (
        found.where(F.col("kind") == _WHOLE).select("part", "id", "first", "last")
        .unionByName(found.where(F.col("kind") == _OPEN).drop("kind").groupBy("part").applyInPandas(compare, ranges))
        .unionByName(found.where(F.col("kind") == _SPLIT).drop("kind").groupBy("part").applyInPandas(compare_split, ranges))
    )


def cut(text: bytes, first: np.ndarray, last: np.ndarray) -> tuple[bytes, int]:
    """A text without the covered windows, and how many separate runs they made."""
    if not len(first):
        return text, 0
    change = np.zeros(len(text) + 1, np.int64)
    np.add.at(change, first, 1)
    np.add.at(change, last + WINDOW, -1)
    gone = np.cumsum(change[:-1]) > 0
    return np.frombuffer(text, np.uint8)[~gone].tobytes(), int(gone[0]) + int((gone[1:] & ~gone[:-1]).sum())


def cut_passages(docs: DataFrame) -> DataFrame:
    """Cut repeated passages: (doc_id, text binary, n_bytes, n_removed, n_spans, kept_sha256).

    Null texts are empty and texts under 50 bytes stay whole. A null id counts as the largest. Ids
    tell documents apart: of rows with one id, none is earlier than another, and their results are
    only defined if their texts are equal.
    """
    parts = _PARTS * int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    keyed = packed_documents(docs, parts)

    def finish(texts: pd.DataFrame, ranges: pd.DataFrame) -> pd.DataFrame:
        ids, first, last = (joined_arrays(ranges[c], np.int64) for c in ("id", "first", "last"))
        order = np.argsort(ids, kind="stable")
        ids, first, last = ids[order], first[order], last[order]
        out = []
        for doc_id, text in zip(texts["id"].tolist(), texts["text"]):
            raw = zstandard.decompress(text)
            lo, hi = np.searchsorted(ids, doc_id), np.searchsorted(ids, doc_id, "right")
            kept, spans = cut(raw, first[lo:hi], last[lo:hi])
            out.append((doc_id, kept, len(raw), len(raw) - len(kept), spans, hashlib.sha256(kept).hexdigest()))
        return pd.DataFrame(out, columns=["doc_id", "text", "n_bytes", "n_removed", "n_spans", "kept_sha256"])

    found = keyed.groupBy("part").cogroup(covered_ranges(docs, parts).groupBy("part")).applyInPandas(
        finish, "doc_id long, text binary, n_bytes long, n_removed long, n_spans long, kept_sha256 string"
    )
    return found.withColumn("doc_id", F.when(F.col("doc_id") < 2**63 - 1, F.col("doc_id")))


def _known_id() -> Column:
    return F.coalesce(F.col("doc_id").cast("long"), F.lit(2**63 - 1)).alias("id")


def packed_documents(docs: DataFrame, parts: int) -> DataFrame:
    """(id, text, part): texts compressed, as they are shuffled twice, and the part of each id."""

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = pa.array((zstandard.compress(text_bytes(t), 3) for t in byte_texts(batch)), pa.binary())
            yield pa.record_batch([batch["id"], texts, _part(batch["id"].to_numpy(), parts)], names=["id", "text", "part"])

    return docs.select(_known_id(), "text").mapInArrow(pack, "id long, text binary, part long")


def remove_repeats(docs: DataFrame) -> DataFrame:
    """What cutting repeated passages does to each document, without the texts."""
    return cut_passages(docs).drop("text")


def cut_repeats(docs: DataFrame) -> DataFrame:
    """The documents with repeated passages cut out of ``text``, in the columns given.

    Documents that were cut to nothing go; a character that lost some of its bytes goes whole.
    """

    @F.pandas_udf("string")
    def decode(texts: pd.Series) -> pd.Series:
        return texts.map(lambda t: bytes(t).decode("utf-8", "ignore"))

    changed = cut_passages(docs).where("n_removed > 0").select(F.col("doc_id").alias("_id"), decode("text").alias("_text"))
    joined = docs.select(F.struct("*").alias("document")).join(changed, F.col("document.doc_id") == F.col("_id"), "left")
    kept = joined.where("_text is null or _text <> ''").select(
        F.col("document").withField("text", F.coalesce("_text", "document.text")).alias("document")
    )
    return kept.select("document.*")

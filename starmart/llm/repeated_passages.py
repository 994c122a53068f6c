"""Cut out every passage of ``MIN_BYTES`` or more bytes that also stands elsewhere.

Passages of ``MIN_WORDS`` or more words that stand elsewhere are found in the same way and
at the same time, whatever their length in bytes; they are reported, not cut. A text is thus
read as two sequences of symbols: its bytes, and 64-bit hashes of its words.

Suffixes are taken at anchors only: in each window of the least length the piece of a
quarter of it with the smallest hash marks one, so equal windows have equal anchors. An
anchor whose piece occurs once cannot lie in a repeat. One whose whole surroundings occur
again lies in repeats only. The rest, near the ends of repeats, goes through an enhanced
suffix array: anchors sorted by the text after them, with common-prefix lengths. A stack
scan lists its common-prefix intervals; the members of an interval are then compared to the
left, and where they differ the repeat ends. Every occurrence of a repeat is reported.
"""

from __future__ import annotations

import hashlib
from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starmart.llm.arrays import Substrings, pieces, word_hashes
from starmart.sources.storage import stored

MIN_BYTES = 400
MIN_WORDS = 51
# Bytes of a symbol of either sequence.
BYTE, WORD = 1, 8
# Surroundings that one suffix array holds; an anchor with more is split by windows.
MAX_MEMBERS = 20_000
_POSITION_BITS = np.uint64(31)  # a text has less than 2 GB
_PLACE = "unit int, id long, text_hash long, start long, before int, windows int"
_WHITE_SPACE = np.isin(np.arange(256), [32, *range(9, 14)])


def _anchors(data: np.ndarray, starts: np.ndarray, ends: np.ndarray, size: int) -> dict[str, np.ndarray]:
    """Anchors of several texts in one buffer of symbols.

    ``start`` is the first of ``windows`` neighbouring windows that share the anchor, which
    lies ``before`` symbols further on.
    """
    gram = size // 4
    if not len(starts) or (ends - starts).max() < size:
        return {}
    parts = Substrings(data)
    at = np.arange(len(data) - gram + 1)
    hashes = parts.hashes(at, at + gram)
    low = (np.uint64(1) << _POSITION_BITS) - np.uint64(1)
    best = (hashes & ~low) | at.astype(np.uint64)
    width, reach = size - gram + 1, 1
    while reach * 2 <= width:
        best = np.minimum(best[:-reach], best[reach:])
        reach *= 2
    if reach < width:
        best = np.minimum(best[:len(best) - (width - reach)], best[width - reach:])
    anchor = (best & low).astype(np.int64)
    text = np.repeat(np.arange(len(starts)), ends - starts)[:len(anchor)]
    inside = np.flatnonzero(np.arange(len(anchor)) + size <= ends[text])
    own = anchor[inside]
    new = np.flatnonzero(np.concatenate([[True], (np.diff(own) != 0) | (np.diff(inside) != 1)]))
    first = inside[new]
    last = inside[np.append(new[1:], len(inside)) - 1]
    return {"text": text[first], "start": first - starts[text[first]], "before": own[new] - first,
            "windows": last - first + 1, "gram": hashes[own[new]].view(np.int64),
            "context": parts.hashes(first, last + size).view(np.int64)}


def _buffer(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """UTF-8 bytes of the texts in one buffer, with their starts and ends."""
    binary = pc.fill_null(texts, "").cast(pa.large_binary())
    offsets = np.frombuffer(binary.buffers()[1], np.int64)[binary.offset:binary.offset + len(binary) + 1]
    data = np.frombuffer(binary.buffers()[2] or b"", np.uint8)[offsets[0]:offsets[-1]]
    return data, offsets[:-1] - offsets[0], offsets[1:] - offsets[0]


def _word_places(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Where the words of all texts start and end."""
    outside = np.concatenate([[True], _WHITE_SPACE[data], [True]])
    edge = np.zeros(len(data) + 1, bool)
    edge[starts], edge[ends] = True, True
    return np.flatnonzero(~outside[1:] & (outside[:-1] | edge)), np.flatnonzero(~outside[:-1] & (outside[1:] | edge))


def _words(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Hashes of the words of all texts, with the first and the end of those of each text."""
    first, end = _word_places(data, starts, ends)
    return word_hashes(data, first, end), np.searchsorted(first, starts), np.searchsorted(first, ends)


def _word_codes(texts: list[bytes]) -> list[bytes]:
    """The hashes of the words of each text, as bytes."""
    ends = np.cumsum([len(t) for t in texts])
    codes, first, end = _words(np.frombuffer(b"".join(texts), np.uint8), np.concatenate([[0], ends[:-1]]), ends)
    return [codes[a:b].tobytes() for a, b in zip(first.tolist(), end.tolist())]


def _find_anchors(sizes: dict[int, int]) -> Callable:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for piece in pieces(batches, "text"):
            texts = _buffer(piece.column("text"))
            for unit, symbols in ((BYTE, texts), (WORD, _words(*texts))):
                found = _anchors(*symbols, sizes[unit])
                if found:
                    rows = pa.array(found.pop("text"))
                    yield pa.RecordBatch.from_arrays(
                        [pa.array(np.full(len(rows), unit, np.int32)), piece.column("id").take(rows),
                         piece.column("text_hash").take(rows), pa.array(found["start"]),
                         pa.array(found["before"], pa.int32()), pa.array(found["windows"], pa.int32()),
                         pa.array(found["gram"]), pa.array(found["context"])],
                        ["unit", "id", "text_hash", "start", "before", "windows", "gram", "context"])

    return run


def common_prefixes(rows: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Common-prefix length of each row of a byte matrix with the next one."""
    differs = rows[1:] != rows[:-1]
    found = np.where(differs.any(axis=1), differs.argmax(axis=1), rows.shape[1])
    return np.minimum(found, np.minimum(lengths[1:], lengths[:-1]))


def prefix_intervals(lcp: np.ndarray, least: int) -> Iterator[tuple[int, int, int]]:
    """``(first, last, depth)`` of all common-prefix intervals of at least ``least`` bytes."""
    stack: list[tuple[int, int]] = []
    for i, depth in enumerate([*lcp.tolist(), 0]):
        begin = i
        while stack and stack[-1][1] > depth:
            begin, deeper = stack.pop()
            yield begin, i, deeper
        if depth >= least and (not stack or stack[-1][1] < depth):
            stack.append((begin, depth))


def repeated_windows(texts: list[bytes], before: np.ndarray, windows: np.ndarray, size: int,
                     unit: int = BYTE) -> list[tuple[int, int, int]]:
    """``(text, first, last)`` windows that occur in another of the texts at its anchor.

    All places and lengths count symbols of ``unit`` bytes.
    """
    lengths, anchors = np.array([len(t) for t in texts]), before * unit
    after = np.zeros((len(texts), int((lengths - anchors).max())), np.uint8)
    ahead = np.zeros((len(texts), int(anchors.max()) + 1), np.uint8)  # right to left
    for i, t in enumerate(texts):
        b = int(anchors[i])
        after[i, :len(t) - b] = np.frombuffer(t, np.uint8)[b:]
        ahead[i, :b] = np.frombuffer(t, np.uint8)[:b][::-1]
    order = np.argsort(after.view(f"S{after.shape[1]}").ravel(), kind="stable")
    left_rank = np.empty(len(texts), np.int64)
    left_rank[np.argsort(ahead.view(f"S{ahead.shape[1]}").ravel(), kind="stable")] = np.arange(len(texts))
    lcp = common_prefixes(after[order], (lengths - anchors)[order]) // unit
    out = []
    for first, last, depth in prefix_intervals(lcp, size // 4):
        members = order[first:last + 1]
        members = members[np.argsort(left_rank[members])]
        left = common_prefixes(ahead[members], anchors[members]) // unit
        # How far each member agrees to the left with some other member.
        agreed = np.maximum(np.append(left, 0), np.insert(left, 0, 0))
        begin = np.maximum(before[members] - agreed, 0)
        end = np.minimum(before[members] - (size - depth), windows[members] - 1)
        keep = begin <= end
        out += zip(members[keep].tolist(), begin[keep].tolist(), end[keep].tolist())
    return out


def _scan_suffixes(sizes: dict[int, int]) -> Callable:
    def run(group: pd.DataFrame) -> pd.DataFrame:
        unit = int(group["unit"].iloc[0])
        size, texts = sizes[unit], group["bytes"].tolist()
        found = repeated_windows(texts if unit == BYTE else _word_codes(texts), group["before"].to_numpy(np.int64),
                                 group["windows"].to_numpy(np.int64), size, unit)
        row, first, last = (np.array(x, np.int64) for x in zip(*found)) if found else (np.zeros(0, np.int64),) * 3
        out = group[["id", "text_hash", "start"]].iloc[row].reset_index(drop=True)
        return pd.DataFrame({"unit": np.full(len(out), unit, np.int32), "id": out["id"], "text_hash": out["text_hash"], "first": out["start"] + first,
                             "end": out["start"] + last + size})

    return run


def _cut_surroundings(sizes: dict[int, int]) -> Callable:
    """The text of all windows of an anchor."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for piece in pieces(batches, "text"):
            data, starts, ends = _buffer(piece.column("text"))
            first, end = _word_places(data, starts, ends)
            words = np.searchsorted(first, starts)
            for row in range(piece.num_rows):
                places = piece.column("places")[row].as_py()
                table = {k: [p[k] for p in places] for k in ("unit", "start", "before", "windows", "gram", "members")}
                cuts = []
                for p in places:
                    a, b = p["start"], p["start"] + p["windows"] - 1 + sizes[p["unit"]]
                    cuts.append((starts[row] + a, starts[row] + b) if p["unit"] == BYTE else
                                (first[words[row] + a], end[words[row] + b - 1]))
                yield pa.RecordBatch.from_pydict({
                    "unit": pa.array(table["unit"], pa.int32()),
                    "id": pa.array([piece.column("id")[row].as_py()] * len(places), pa.int64()),
                    "text_hash": [piece.column("text_hash")[row].as_py()] * len(places),
                    "start": table["start"], "before": pa.array(table["before"], pa.int32()),
                    "windows": pa.array(table["windows"], pa.int32()), "gram": table["gram"], "members": table["members"],
                    "bytes": [data[a:b].tobytes() for a, b in cuts]})

    return run


def _each_window(sizes: dict[int, int]) -> Callable:
    """Two 64-bit hashes of every window of an anchor."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_pylist():
                at, size = np.arange(row["windows"]), sizes[row["unit"]]
                text = row["bytes"] if row["unit"] == BYTE else _word_codes([row["bytes"]])[0]
                symbols = np.frombuffer(text, f"u{row['unit']}")
                code = Substrings(symbols).hashes(at, at + size)
                back = Substrings(symbols[::-1]).hashes(at, at + size)[::-1]
                yield pa.RecordBatch.from_pydict({
                    "unit": pa.array([row["unit"]] * len(at), pa.int32()),
                    "id": pa.array([row["id"]] * len(at), pa.int64()), "text_hash": [row["text_hash"]] * len(at),
                    "first": row["start"] + at, "a": code.view(np.int64), "b": np.ascontiguousarray(back).view(np.int64)})

    return run


def repeated_spans(docs: DataFrame, size: int = MIN_BYTES, words: int = MIN_WORDS) -> DataFrame:
    """``unit, id, text_hash, first, end`` of stretches made of repeated windows; they may overlap.

    Places count bytes where ``unit`` is ``BYTE``, and words where it is ``WORD``.
    """
    sizes = {BYTE: size, WORD: words}
    least = F.when(F.col("unit") == BYTE, size).otherwise(words)
    anchors = stored(docs.mapInArrow(_find_anchors(sizes), _PLACE + ", gram long, context long"), "anchors")
    grams = stored(anchors.groupBy("gram").agg(F.count("*").alias("n"), F.min("context").alias("c0"), F.max("context").alias("c1"))
                   .where("n > 1").select("gram", (F.col("c0") != F.col("c1")).alias("differs")), "repeated-grams")
    repeated = stored(anchors.join(grams, "gram"), "repeated-anchors")
    span = ["unit", "id", "text_hash", F.col("start").alias("first"), (F.col("start") + F.col("windows") - 1 + least).alias("end")]
    inner = repeated.where("not differs").select(*span)
    # Near the ends of repeats: surroundings that occur again as a whole are settled.
    edge = repeated.where("differs").drop("differs")
    place = F.struct("unit", "id", "text_hash", "start", "before", "windows")
    contexts = stored(edge.groupBy("gram", "context").agg(F.count("*").alias("n"), F.min(place).alias("place")), "surroundings")
    whole = edge.join(contexts.where("n > 1").select("gram", "context"), ["gram", "context"]).select(*span)
    # All others are compared with each distinct surroundings of the same piece.
    members = contexts.groupBy("gram").agg(F.count("*").alias("members"), F.min("n").alias("fewest")).where("fewest = 1")
    wanted = contexts.join(members, "gram").select("place.*", "gram", "members").groupBy("id", "text_hash").agg(
        F.collect_list(F.struct("unit", "start", "before", "windows", "gram", "members")).alias("places"))
    known = F.coalesce(F.col("id"), F.lit(0))
    cut = stored(docs.withColumn("k", known).join(wanted.withColumn("k", known).drop("id"), ["k", "text_hash"])
                 .select("id", "text_hash", "text", "places").mapInArrow(
        _cut_surroundings(sizes), _PLACE + ", gram long, members long, bytes binary"), "surrounding-bytes")
    small = cut.where(F.col("members") <= MAX_MEMBERS)
    bins = small.count() // MAX_MEMBERS + 1
    scanned = small.groupBy("unit", F.pmod("gram", F.lit(bins)).alias("bin")).applyInPandas(
        _scan_suffixes(sizes), "unit int, id long, text_hash long, first long, end long")
    each = stored(cut.where(F.col("members") > MAX_MEMBERS).mapInArrow(
        _each_window(sizes), "unit int, id long, text_hash long, first long, a long, b long"), "windows")
    twice = each.groupBy("a", "b").agg(F.count("*").alias("n")).where("n > 1").drop("n")
    split = each.join(twice, ["a", "b"]).select("unit", "id", "text_hash", "first", (F.col("first") + least).alias("end"))
    return inner.unionByName(whole).unionByName(scanned).unionByName(split)


def _merge(spans: list[dict]) -> list[tuple[int, int]]:
    out: list[list[int]] = []
    for first, end in sorted((s["first"], s["end"]) for s in spans or ()):
        if out and first <= out[-1][1]:
            out[-1][1] = max(out[-1][1], end)
        else:
            out.append([first, end])
    return [(a, b) for a, b in out]


def _cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    ranges = pa.list_(pa.struct([("first", pa.int64()), ("end", pa.int64())]))
    for piece in pieces(batches, "text"):
        out: dict[str, list] = {"removed": [], "kept": [], "n_bytes": [], "passages": []}
        for text, spans in zip(piece.column("text").to_pylist(), piece.column("spans").to_pylist()):
            data, (merged, passages) = (text or "").encode(), (
                _merge([s for s in spans or () if s["unit"] == unit]) for unit in (BYTE, WORD))
            cuts = [0, *(x for s in merged for x in s), len(data)]
            out["n_bytes"].append(len(data))
            out["removed"].append([{"first": a, "end": b} for a, b in merged])
            out["passages"].append([{"first": a, "end": b} for a, b in passages])
            out["kept"].append(b"".join(data[a:b] for a, b in zip(cuts[::2], cuts[1::2])))
        yield pa.RecordBatch.from_arrays(
            [piece.column("doc_id"), pa.array(out["n_bytes"], pa.int64()),
             pa.array(out["removed"], ranges), pa.array(out["kept"], pa.binary()), pa.array(out["passages"], ranges)],
            ["doc_id", "n_bytes", "removed", "kept", "passages"])


def remove_repeats(docs: DataFrame, size: int = MIN_BYTES, words: int = MIN_WORDS) -> DataFrame:
    """``doc_id, n_bytes, removed, kept, passages`` for every document row.

    ``removed`` lists the cut byte ranges, ``kept`` holds the remaining UTF-8 bytes. A byte
    is cut when it lies in a string of ``size`` bytes that also starts anywhere else, in
    the same text or another; matches do not cross texts. Repeated rows are copies of each
    other. NULL and empty texts stay empty. ``passages`` lists the ranges of words that lie
    in passages of ``words`` words which also start anywhere else.
    """
    rows = docs.select(F.col("doc_id").cast("long").alias("id"), F.xxhash64("text").alias("text_hash"), "text")
    spans = stored(repeated_spans(rows.where("text IS NOT NULL"), size, words).distinct(), "repeats")
    per_text = spans.groupBy(F.coalesce("id", F.lit(0)).alias("k"), "text_hash").agg(
        F.collect_list(F.struct("unit", "first", "end")).alias("spans"))
    return (rows.withColumn("k", F.coalesce("id", F.lit(0))).join(per_text, ["k", "text_hash"], "left")
            .select(F.col("id").alias("doc_id"), "text", "spans")
            .mapInArrow(_cut, "doc_id long, n_bytes long, removed array<struct<first:long,end:long>>, kept binary, "
                              "passages array<struct<first:long,end:long>>"))


def documents_without_repeats(spark: SparkSession, source_dir: str) -> DataFrame:
    """What is cut from every document, and a digest of what remains."""
    removed, repeated = (F.aggregate(ranges, F.lit(0).cast("long"), lambda n, s: n + s["end"] - s["first"])
                         for ranges in ("removed", "passages"))
    return remove_repeats(spark.read.parquet(f"{source_dir}/documents.parquet")).select(
        "doc_id", "n_bytes", removed.alias("n_removed"), F.size("removed").cast("long").alias("n_spans"),
        F.sha2("kept", 256).alias("kept_sha256"), repeated.alias("n_repeated_words"))

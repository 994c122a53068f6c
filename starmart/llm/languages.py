"""Languages of a document as a mixture, inferred by expectation-maximisation.

Each known language is a multinomial over hashed letter trigrams, counted over all labelled
training documents. A document's trigrams are explained by a mixture of languages: EM
estimates the shares, and a language joins the mixture only if it raises the likelihood by
more than a penalty. The language with the largest share is the prediction.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from starmart.llm.arrays import pieces

BUCKET_BITS = 15
UNKNOWN = "und"
# Gain in log-likelihood per log(number of trigrams) that a further language must bring.
PENALTY = 3.0
STEPS = 25
# ASCII characters other than letters count as one blank; bytes of other letters stay.
_BYTES = np.array([b if b >= 128 or chr(b).isalpha() else 32 for b in range(256)], np.uint32)


def trigram_counts(texts: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Buckets and counts of the letter trigrams of every text."""
    lower = pc.utf8_lower(pc.fill_null(texts, "")).cast(pa.large_binary())
    offsets = np.frombuffer(lower.buffers()[1], np.int64)[lower.offset:lower.offset + len(lower) + 1]
    data = _BYTES[np.frombuffer(lower.buffers()[2] or b"", np.uint8)[offsets[0]:offsets[-1]]]
    codes = (data[:-2] << np.uint32(16) | data[1:-1] << np.uint32(8) | data[2:]) * np.uint32(0x9E3779B1) >> np.uint32(32 - BUCKET_BITS)
    blank = (data[:-2] == 32) & (data[1:-1] == 32)
    for a, b in zip((offsets[:-1] - offsets[0]).tolist(), (offsets[1:] - offsets[0]).tolist()):
        end = max(a, b - 2)
        counts = np.bincount(codes[a:end][~blank[a:end]], minlength=1)
        used = np.flatnonzero(counts)
        yield used, counts[used].astype(np.float64)


def _count_by_language(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    totals: dict[str, np.ndarray] = {}
    for piece in pieces(batches, "text"):
        for lang, (used, counts) in zip(piece.column("lang").to_pylist(), trigram_counts(piece.column("text"))):
            totals.setdefault(lang, np.zeros(1 << BUCKET_BITS))[used] += counts
    for lang, counts in totals.items():
        used = np.flatnonzero(counts)
        yield pa.RecordBatch.from_pydict({"lang": [lang] * len(used), "bucket": used, "n": counts[used].astype(np.int64)})


def learn_languages(docs: DataFrame) -> tuple[list[str], np.ndarray]:
    """Languages in ``lang`` and the probability of each trigram bucket in them.

    Counts cover all rows with text and language. The driver gets at most ``2**BUCKET_BITS``
    numbers a language.
    """
    counts = (docs.where("text IS NOT NULL AND lang IS NOT NULL").select("lang", "text")
              .mapInArrow(_count_by_language, "lang string, bucket long, n long")
              .groupBy("lang", "bucket").agg(F.sum("n").alias("n")).toPandas())
    names = sorted(counts["lang"].unique())
    table = np.full((len(names), 1 << BUCKET_BITS), 0.5)
    table[np.searchsorted(names, counts["lang"]) if names else [], counts["bucket"].to_numpy(int)] += counts["n"].to_numpy(float)
    return names, table / table.sum(axis=1, keepdims=True)


def mixture(likelihoods: np.ndarray, counts: np.ndarray) -> tuple[np.ndarray, float]:
    """Shares of the languages (rows) that explain the counts best, and the log-likelihood."""
    shares = np.full(len(likelihoods), 1 / len(likelihoods))
    if len(shares) > 1:
        for _ in range(STEPS):
            shares = shares * (likelihoods @ (counts / (shares @ likelihoods))) / counts.sum()
    return shares, float(counts @ np.log(shares @ likelihoods))


def infer_languages(table: np.ndarray, used: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """Share of every language in a document; 0 for those outside the selected set."""
    likelihoods = table[:, used]
    single = np.log(likelihoods) @ counts
    chosen = [int(single.argmax())]
    shares, best = np.ones(1), float(single.max())
    penalty = PENALTY * np.log(counts.sum() + 1)
    everything, limit = mixture(likelihoods, counts)
    # No subset can be likelier than all languages together.
    while len(chosen) < len(table) and limit - best > penalty:
        others = [i for i in np.argsort(-everything, kind="stable").tolist() if i not in chosen]
        tried, likelihood = mixture(likelihoods[[*chosen, others[0]]], counts)
        if likelihood - best <= penalty:
            break
        chosen, shares, best = [*chosen, others[0]], tried, likelihood
    out = np.zeros(len(table))
    out[chosen] = shares
    return out


def _predict(model) -> Callable:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        names, table = model.value
        for piece in pieces(batches, "text"):
            found = []
            for readable, (used, counts) in zip(piece.column("readable").to_pylist(), trigram_counts(piece.column("text"))):
                if not readable or not names:
                    found.append([])
                    continue
                # A text of one or two letters has no trigram; all languages are equal then.
                shares = infer_languages(table, used, counts) if len(used) else np.full(len(names), 1 / len(names))
                found.append(sorted(({"lang": n, "share": float(min(s, 1.0))} for n, s in zip(names, shares) if s > 0),
                                    key=lambda x: -x["share"]))
            kind = pa.list_(pa.struct([("lang", pa.string()), ("share", pa.float64())]))
            yield pa.RecordBatch.from_arrays([piece.column("doc_id"), pa.array(found, kind)], ["doc_id", "languages"])

    return run


def identify_languages(docs: DataFrame, training: DataFrame) -> DataFrame:
    """``doc_id, languages`` of every document row: its languages by falling share.

    ``training`` needs ``text`` and ``lang``; predictions use the text alone. NULL texts, and
    texts without a letter, have no languages. Ties go to the first language by name.
    Without training rows no document has languages.
    """
    model = docs.sparkSession.sparkContext.broadcast(learn_languages(training))
    readable = F.coalesce(F.col("text").rlike(r"\p{L}"), F.lit(False))
    return docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text", readable.alias("readable")).mapInArrow(
        _predict(model), "doc_id long, languages array<struct<lang:string,share:double>>")


def held_out(doc_id: Column) -> Column:
    """True for the fifth of the documents that is never learnt from."""
    return F.crc32(doc_id.cast("string").cast("binary")) % 5 == 0


def document_languages(spark: SparkSession, source_dir: str) -> DataFrame:
    """Predicted language of every document, learnt from four fifths of them."""
    docs = spark.read.parquet(f"{source_dir}/documents.parquet").select("doc_id", "text", "lang")
    top = F.get("languages", F.lit(0))
    return identify_languages(docs, docs.where(~held_out(F.col("doc_id")))).select(
        "doc_id", held_out(F.col("doc_id")).alias("held_out"),
        F.coalesce(top["lang"], F.lit(UNKNOWN)).alias("lang_pred"), F.coalesce(top["share"], F.lit(0.0)).alias("score"))

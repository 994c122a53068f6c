"""Token ids of a corpus in compressed binary files.

Texts become token ids of a given tokenizer, each followed by an end id. The ids are
written in ascending ``doc_id`` order with a canonical Huffman code of limited length, built
from the counts of the whole corpus. The files are independent blocks of whole documents;
every ``STRIDE`` ids a block notes its bit offset, so decoding can begin there, and all
stretches of a block are decoded side by side through one lookup table.

Files under the output folder (Parquet):

- ``codes``: ``id``, ``bits`` (code length). Codes are assigned by length, then id.
- ``blocks``: ``part``, ``block`` (their order is that of the documents), ``n_ids``,
  ``doc_ids`` and ``sizes`` (little-endian 64-bit, one per document; ``no_id`` flags
  documents without id), ``offsets`` (little-endian 64-bit, bit offset of every
  ``STRIDE``-th id) and ``data`` (codes from the highest bit on).
"""

from __future__ import annotations

import json
import os
import zlib
from collections.abc import Callable, Iterator
from string import ascii_lowercase

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from starmart.llm.arrays import gather, pieces
from starmart.sources.storage import stored
from starmart.session import scratch_path

TOKENIZER_FILE = "word_bpe_49k.json"
END_ID = 1
MAX_BITS = 20
STRIDE = 256
# Parts of words whose ids a task remembers; beyond them, only those met last stay.
REMEMBERED_WORDS = 500_000
# Bytes of text whose words are looked up together, and bytes of text or ids handled at once; a longer text is taken whole.
LOOKUP_BYTES = 1 << 23
ENCODED_BYTES = 1 << 19
PARTS_AT_ONCE = 500

# ASCII punctuation but the apostrophe, which may belong to the letters.
AFTER_LETTERS = "!\"#$%&()*+,-./:;<=>?@[\\]^_`{|}~"


def _after(words: pa.Array, skipped: pa.Array) -> pa.Array:
    """What follows the first ``skipped`` bytes of each word."""
    offsets = np.frombuffer(words.buffers()[1], np.int32)[words.offset:words.offset + len(words) + 1].astype(np.int64)
    lengths = np.diff(offsets) - skipped.to_numpy()
    data = gather(np.frombuffer(words.buffers()[2] or b"", np.uint8), offsets[1:] - lengths, lengths, np.arange(len(words)))
    ends = np.concatenate([[0], np.cumsum(lengths)]).astype(np.int32)
    return pa.StringArray.from_buffers(len(words), pa.py_buffer(ends), pa.py_buffer(data))


class WordEncoder:
    """Encodes texts word by word, each distinct word once.

    This needs a tokenizer that drops white space and joins neither words nor letters with
    punctuation, as those with word-end marks do. The first text of every group is also encoded whole as a check.
    """

    def __init__(self, definition: str):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        from tokenizers import Tokenizer
        from tokenizers.pre_tokenizers import WhitespaceSplit

        self.tokenizer = Tokenizer.from_str(definition)
        # Remembered parts, the number of ids of each, and all these ids.
        self.known, self.sizes, self.ids = pa.array([""]), np.zeros(1, np.int64), np.zeros(0, np.uint32)
        upper, lower = (self.tokenizer.encode(x, add_special_tokens=False).ids for x in ("ABZ", "abz"))
        self.ignores_case = upper == lower
        model, vocabulary = json.loads(definition)["model"], self.tokenizer.get_vocab()
        # Words of a-z need no clean-up before the model, unless this tokenizer treats them in a way of its own.
        self.plain = Tokenizer(self.tokenizer.model)
        self.plain.pre_tokenizer = WhitespaceSplit()
        sample = " ".join([*ascii_lowercase, *[w for w in model["vocab"] if w.isascii() and w.isalpha() and w.islower()][:2000]])
        if len({tuple(t.encode(sample, add_special_tokens=False).ids) for t in (self.plain, self.tokenizer)}) > 1:
            self.plain = self.tokenizer
        suffix = model.get("end_of_word_suffix")
        self.ends_word = np.zeros(max(vocabulary.values()) + 1, bool)
        # Special tokens stand outside the model's vocabulary and are words of their own.
        self.ends_word[[i for token, i in vocabulary.items()
                        if suffix and (token.endswith(suffix) or token not in model["vocab"])]] = True

    def parts(self, words: pa.Array) -> pa.Array:
        """Two parts of every word, encoded apart: its letters, and the punctuation after them.

        A word of another shape is its own first part, with an empty second one.
        """
        letters = pc.ascii_rtrim(words, AFTER_LETTERS)
        plain = pc.utf8_is_alpha(letters)
        heads = pc.if_else(plain, pc.ascii_lower(letters) if self.ignores_case else letters, words)
        return pa.concat_arrays([heads, pc.if_else(plain, _after(words, pc.binary_length(letters)), "")])

    def encode_each(self, parts: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """All ids of the parts, encoded one by one, and the number of ids of each."""
        ids = [found.ids for found in self.tokenizer.encode_batch_fast(parts, add_special_tokens=False)]
        return np.array([i for own in ids for i in own], np.uint32), np.array([len(own) for own in ids], np.int64)

    def encode_letters(self, parts: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """The same for parts of letters alone, encoded as one text and cut at the word-end marks.

        Letters always give at least one such mark, so equal numbers of parts and marks mean
        one mark each. Otherwise (a few letters are taken apart) they are encoded one by one.
        Other parts may have no mark, as a no-break space, or several, as a number.
        """
        out = [(np.zeros(0, np.uint32), np.zeros(0, np.int64))]
        for at in range(0, len(parts), PARTS_AT_ONCE):
            some = parts[at:at + PARTS_AT_ONCE]
            text = " ".join(some)
            tokenizer = self.plain if text.isascii() and text.islower() else self.tokenizer
            ids = np.array(tokenizer.encode_batch_fast([text], add_special_tokens=False)[0].ids, np.uint32)
            ends = np.flatnonzero(self.ends_word[ids]) + 1
            whole = len(ends) == len(some) and ends[-1] == len(ids)
            out.append((ids, np.diff(ends, prepend=0)) if whole else self.encode_each(some))
        ids, sizes = zip(*out)
        return np.concatenate(ids), np.concatenate(sizes)

    def encode_parts(self, parts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Ids of distinct parts, with the start and number of those of each part.

        Only parts that are not remembered reach the tokenizer.
        """
        at = pc.fill_null(pc.index_in(parts, value_set=self.known), -1).to_numpy().astype(np.int64)
        new = np.flatnonzero(at < 0)
        missing = parts.take(pa.array(new))
        alpha, ascii_only = np.asarray(pc.utf8_is_alpha(missing)), np.asarray(pc.string_is_ascii(missing))
        new = np.concatenate([new[alpha & ascii_only], new[alpha & ~ascii_only], new[~alpha]])
        at[new] = len(self.known) + np.arange(len(new))
        added = parts.take(pa.array(new))
        texts, letters = added.to_numpy(zero_copy_only=False).tolist(), int(alpha.sum())
        found = [(self.ids, self.sizes), self.encode_letters(texts[:letters]), self.encode_each(texts[letters:])]
        ids, sizes = (np.concatenate(x) for x in zip(*found))
        starts = np.cumsum(sizes) - sizes
        if len(sizes) > REMEMBERED_WORDS:
            self.known, self.sizes, self.ids = parts, sizes[at], gather(ids, starts, sizes, at)
        else:
            self.known, self.sizes, self.ids = pa.concat_arrays([self.known, added]), sizes, ids
        return ids, starts[at], sizes[at]

    def encode_all(self, groups: list[pa.Array]) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """For each group of texts all their ids, and the number of ids of each text.

        The words of all groups are looked up together.
        """
        offsets, words = [], []
        for texts in groups:
            split = pc.ascii_split_whitespace(texts)
            offsets.append(split.offsets.to_numpy() - split.offsets[0].as_py())
            words.append(split.flatten().dictionary_encode())
        words = pa.chunked_array(words).unify_dictionaries().chunks
        parts = self.parts(words[0].dictionary).dictionary_encode()
        encoded, starts, sizes = self.encode_parts(parts.dictionary)
        # Ids of every distinct word: those of its first and second part.
        first, second = parts.indices.to_numpy().reshape(2, -1)
        encoded = gather(encoded, starts, sizes, np.stack([first, second], axis=1).reshape(-1))
        sizes = sizes[first] + sizes[second]
        starts = np.cumsum(sizes) - sizes
        for texts, cuts, own in zip(groups, offsets, words):
            picks = own.indices.to_numpy()
            ids = gather(encoded, starts, sizes, picks)
            ends = np.concatenate([[0], np.cumsum(sizes[picks])])
            per_text = np.diff(ends[cuts])
            if len(texts):
                whole = self.tokenizer.encode_batch_fast([texts[0].as_py()], add_special_tokens=False)[0].ids
                if whole != ids[:per_text[0]].tolist():
                    raise ValueError("this tokenizer does not encode texts word by word")
            yield ids, per_text

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """All ids of the texts, and the number of ids of each text."""
        return next(self.encode_all([texts]))


def _encode_texts(definition, end_id: int, width: str) -> Callable:
    """Texts to their ids, in 16 bits each if the vocabulary allows it."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = WordEncoder(definition.value)
        for neighbours in pieces(batches, "text", LOOKUP_BYTES):
            group = list(pieces(iter([neighbours]), "text", ENCODED_BYTES))
            encoded = encoder.encode_all([pc.fill_null(piece.column("text"), "") for piece in group])
            for piece, (ids, sizes) in zip(group, encoded):
                data = np.insert(ids, np.cumsum(sizes), end_id).astype(width)
                ends = np.concatenate([[0], np.cumsum(sizes + 1)]) * data.itemsize
                rows = pa.LargeBinaryArray.from_buffers(pa.large_binary(), len(sizes), [None, pa.py_buffer(ends), pa.py_buffer(data)])
                yield pa.RecordBatch.from_arrays([*piece.drop_columns(["text"]).columns, rows.cast(pa.binary())],
                                                 [*piece.drop_columns(["text"]).schema.names, "ids"])

    return run


def _width(definition: str) -> str:
    """The smallest type for all ids of a tokenizer, read from its definition alone."""
    parsed = json.loads(definition)
    ids = [*parsed["model"]["vocab"].values(), *(token["id"] for token in parsed.get("added_tokens") or ())]
    return "<u2" if max(ids) < 1 << 16 else "<u4"


def code_lengths(counts: np.ndarray, max_bits: int) -> np.ndarray:
    """Optimal code lengths of at most ``max_bits`` for counts in ascending order.

    Package-merge: on each level the cheapest items of the level before are paired, and the
    symbols among the cheapest ``2n - 2`` items say on how many levels each is used.
    """
    n = len(counts)
    if n < 2:
        return np.ones(n, np.int64)
    levels, pairs = [], np.empty(0)
    for _ in range(max_bits):
        values = np.concatenate([counts, pairs])
        order = np.argsort(values, kind="stable")
        levels.append(order < n)
        merged = values[order][:len(values) // 2 * 2]
        pairs = merged[::2] + merged[1::2]
    lengths, needed = np.zeros(n, np.int64), 2 * n - 2
    for is_symbol in reversed(levels):
        symbols = int(is_symbol[:needed].sum())
        lengths[:symbols] += 1
        needed = 2 * (needed - symbols)
    return lengths


class Code:
    """A canonical code: shorter codes first, then smaller ids."""

    def __init__(self, ids: np.ndarray, bits: np.ndarray):
        order = np.lexsort((ids, bits))
        self.ids, self.bits = ids[order].astype(np.int64), bits[order].astype(np.int64)
        self.spans = np.int64(1) << (MAX_BITS - self.bits)
        self.firsts = np.cumsum(self.spans) - self.spans

    def encoder(self) -> tuple[np.ndarray, np.ndarray]:
        """Code (right-aligned) and its length, by id."""
        size = int(self.ids.max(initial=0)) + 1
        codes, bits = np.zeros(size, np.uint64), np.zeros(size, np.int64)
        codes[self.ids], bits[self.ids] = self.firsts >> (MAX_BITS - self.bits), self.bits
        return codes, bits

    def decoder(self) -> tuple[np.ndarray, np.ndarray]:
        """Id and code length, by the next ``MAX_BITS`` bits."""
        ids, bits = np.zeros(1 << MAX_BITS, np.uint32), np.ones(1 << MAX_BITS, np.uint8)
        used = int(self.spans.sum())
        ids[:used], bits[:used] = np.repeat(self.ids, self.spans), np.repeat(self.bits, self.spans)
        return ids, bits


def pack(ids: np.ndarray, codes: np.ndarray, bits: np.ndarray) -> tuple[bytes, bytes]:
    """Bit stream of the ids, and the bit offset of every ``STRIDE``-th one."""
    lengths = bits[ids]
    at = np.cumsum(lengths) - lengths
    word = at >> 5
    # A code starts within one 32-bit word and may reach into the next.
    wide = codes[ids] << (64 - lengths - (at & 31)).astype(np.uint64)
    starts = np.flatnonzero(np.diff(word, prepend=-1))
    out = np.zeros(int(word[-1]) + 2, np.uint64)
    joined = np.bitwise_or.reduceat(wide, starts)
    out[word[starts]] |= joined >> np.uint64(32)
    out[word[starts] + 1] |= joined & np.uint64(0xFFFFFFFF)
    return out.astype(">u4").tobytes(), at[::STRIDE].astype("<i8").tobytes()


def unpack(data: bytes, offsets: bytes, n: int, ids: np.ndarray, bits: np.ndarray) -> np.ndarray:
    """Decode ``n`` ids; every stretch between two offsets takes one step at a time."""
    words = np.concatenate([np.frombuffer(data, ">u4").astype(np.uint64), np.zeros(2, np.uint64)])
    at = np.frombuffer(offsets, "<i8").copy()
    out = np.zeros((STRIDE, len(at)), np.uint32)
    last = len(words) - 2
    for step in range(STRIDE):
        w = np.minimum(at >> 5, last)  # the last stretch may run on past its end
        window = (words[w] << np.uint64(32)) | words[w + 1]
        key = (window << (at & 31).astype(np.uint64)) >> np.uint64(64 - MAX_BITS)
        out[step] = ids[key]
        at += bits[key]
    return out.T.reshape(-1)[:n]


def _id_arrays(rows: pa.Array, width: str) -> tuple[np.ndarray, np.ndarray]:
    """All ids of some documents, and the number of ids of each."""
    offsets = np.frombuffer(rows.buffers()[1], np.int32)[rows.offset:rows.offset + len(rows) + 1]
    return np.frombuffer(rows.buffers()[2], "u1")[offsets[0]:offsets[-1]].view(width), np.diff(offsets) // np.dtype(width).itemsize


def _count_ids(width: str) -> Callable:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(0, np.int64)
        for piece in pieces(batches, "ids"):
            found = np.bincount(_id_arrays(piece.column("ids"), width)[0])
            if len(found) > len(total):
                total, found = found, total
            total[:len(found)] += found
        used = np.flatnonzero(total)
        yield pa.RecordBatch.from_pydict({"id": used, "n": total[used]})

    return run


def _pack_blocks(lengths, width: str) -> Callable:
    """Sorted documents to blocks of bounded size, a longer document being a block of its own."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        codes, bits = Code(*lengths.value).encoder()
        for block, piece in enumerate(pieces(batches, "ids", ENCODED_BYTES)):
            ids, sizes = _id_arrays(piece.column("ids"), width)
            doc_ids = piece.column("doc_id")
            data, offsets = pack(ids, codes, bits)
            yield pa.RecordBatch.from_pydict({
                "part": piece.column("part").slice(0, 1), "block": pa.array([block], pa.int64()),
                "n_ids": pa.array([len(ids)], pa.int64()),
                "doc_ids": [pc.fill_null(doc_ids, 0).to_numpy().astype("<i8").tobytes()],
                "no_id": [np.asarray(doc_ids.is_null()).astype("u1").tobytes()],
                "sizes": [sizes.astype("<i8").tobytes()], "offsets": [offsets], "data": [data]})

    return run


def write_tokens(docs: DataFrame, path: str, tokenizer: str | None = None, end_id: int = END_ID) -> None:
    """Encode ``doc_id, text`` and write the ids under ``path``.

    ``tokenizer`` is a tokenizer file, by default ``word_bpe_49k.json`` in the folder named
    by ``TOKENIZER_DIR``. NULL and empty texts hold only the end id. Documents without id
    come first; those with equal ids follow each other in an order fixed by their text.
    """
    spark = docs.sparkSession
    with open(tokenizer or os.path.join(os.environ["TOKENIZER_DIR"], TOKENIZER_FILE), encoding="utf-8") as f:
        definition = spark.sparkContext.broadcast(f.read())
    width = _width(definition.value)
    # Hashes of the text order documents with equal ids, so sorting moves ids alone, and no texts.
    keyed = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text", F.xxhash64("text").alias("a"), F.hash("text").alias("b"))
    encoded = stored(keyed.mapInArrow(_encode_texts(definition, end_id, width), "doc_id long, a long, b int, ids binary"), "token-ids")
    # One row for each id in use, so no more than the vocabulary.
    counts = (encoded.select("ids").mapInArrow(_count_ids(width), "id long, n long").groupBy("id").agg(F.sum("n").alias("n"))
              .orderBy("n", "id").toPandas())
    ids, bits = counts["id"].to_numpy(np.int64), code_lengths(counts["n"].to_numpy(np.float64), MAX_BITS)
    spark.createDataFrame(list(zip(ids.tolist(), bits.tolist())), "id long, bits int").write.parquet(f"{path}/codes")
    ordered = encoded.orderBy("doc_id", "a", "b").select("doc_id", "ids", F.spark_partition_id().alias("part"))
    ordered.mapInArrow(_pack_blocks(spark.sparkContext.broadcast((ids, bits)), width), (
        "part int, block long, n_ids long, doc_ids binary, no_id binary, sizes binary, offsets binary, data binary"
    )).write.parquet(f"{path}/blocks")


def _unpack_blocks(lengths, with_ids: bool) -> Callable:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        ids, bits = Code(*lengths.value).decoder()
        for batch in batches:
            for i in range(batch.num_rows):
                row = batch.slice(i, 1).to_pylist()[0]
                found = unpack(row["data"], row["offsets"], row["n_ids"], ids, bits).astype("<u4")
                sizes = np.frombuffer(row["sizes"], "<i8")
                ends = np.cumsum(sizes)
                spans = list(zip((ends - sizes).tolist(), ends.tolist()))
                no_id = np.frombuffer(row["no_id"], "u1").astype(bool)
                columns = {
                    "doc_id": pa.array(np.frombuffer(row["doc_ids"], "<i8"), mask=no_id),
                    "start": ends - sizes + row["before"], "n_tokens": sizes,
                    "ids_crc32": pa.array([zlib.crc32(found[a:b]) for a, b in spans], pa.int64())}
                if with_ids:
                    columns["ids"] = pa.ListArray.from_arrays(
                        np.concatenate([[0], ends]).astype(np.int32), found.astype(np.int32))
                yield pa.RecordBatch.from_pydict(columns)

    return run


def read_tokens(spark: SparkSession, path: str, with_ids: bool = True) -> DataFrame:
    """``doc_id, start, n_tokens, ids_crc32`` and, if wanted, ``ids`` of every document.

    ``start`` is the number of ids of all documents before it.
    """
    codes = spark.read.parquet(f"{path}/codes").toPandas()
    lengths = spark.sparkContext.broadcast((codes["id"].to_numpy(), codes["bits"].to_numpy()))
    blocks = spark.read.parquet(f"{path}/blocks")
    sizes = blocks.select("part", "block", "n_ids")
    before = (Window.unboundedPreceding, -1)
    # One row for each written partition, then the blocks within each.
    parts = sizes.groupBy("part").agg(F.sum("n_ids").alias("n")).select(
        "part", F.coalesce(F.sum("n").over(Window.orderBy("part").rowsBetween(*before)), F.lit(0)).alias("part_start"))
    starts = stored(sizes.join(parts, "part").select("part", "block", (F.col("part_start") + F.coalesce(
        F.sum("n_ids").over(Window.partitionBy("part").orderBy("block").rowsBetween(*before)), F.lit(0))).alias("before")),
        "token-starts")
    return blocks.join(starts, ["part", "block"]).mapInArrow(
        _unpack_blocks(lengths, with_ids),
        "doc_id long, start long, n_tokens long, ids_crc32 long" + ", ids array<int>" * with_ids)


def token_sequences(docs: DataFrame) -> DataFrame:
    """Write the documents' ids to a new shared folder and describe what the files hold."""
    path = scratch_path(docs.sparkSession, "tokens")
    write_tokens(docs, path)
    return read_tokens(docs.sparkSession, path, with_ids=False)


def document_tokens(spark: SparkSession, source_dir: str) -> DataFrame:
    """Position, number and checksum of every document's token ids, read from the files."""
    return token_sequences(spark.read.parquet(f"{source_dir}/documents.parquet"))

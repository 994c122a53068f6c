"""Every corpus operator against a plain brute-force version, on rows made up for the tests."""

import base64
import hashlib
import os
import random
import re
import zlib
from collections import Counter
from types import SimpleNamespace

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from starmart.llm import archive, components, decontamination, languages, mixing, near_duplicates
from starmart.llm import personal_data, quality, repeated_lines, repeated_passages, tokens

WORD = re.compile(r"[^\x20\x09-\x0D]+")
# A column that operators must carry through or ignore, under a name they might use themselves.
SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, size string"


def made_up_text(rng, n, vocabulary=400):
    return " ".join(f"{rng.choice('bcdfgmnprst')}{rng.choice('aeiou')}x{rng.randrange(vocabulary)}" for _ in range(n))


def table(spark, texts, sources=None):
    rows = [(i, t, "en", (sources or ["a"] * len(texts))[i], len(t or ""), "x") for i, t in enumerate(texts)]
    return spark.createDataFrame(rows, SCHEMA).repartition(3)


@pytest.fixture(scope="module")
def texts():
    rng = random.Random(5)
    passage = made_up_text(rng, 120)
    base = made_up_text(rng, 200).split(" ")
    near = [" ".join(w if i % 60 else "changed" + str(k) for i, w in enumerate(base)) for k in range(12)]
    lines = "\n".join(made_up_text(rng, 6) for _ in range(8))
    return [None, "", " \n ", "one two", "One TWO", "a b c d e", passage, "start " + passage + " end", passage,
            made_up_text(rng, 30) + " " + passage[100:700] + " tail", *near, " ".join(base), lines,
            "first\n" + lines + "\nlast", "x " * 900, "naïve üß € 10", made_up_text(rng, 3000),
            "\x00" * 500, made_up_text(rng, 60)]


def rows_of(df, *columns):
    return {r[0]: tuple(r)[1:] for r in df.select(*columns).collect()}


@pytest.mark.parametrize("members", [20_000, 1])
def test_repeated_passages(spark, texts, members, monkeypatch):
    monkeypatch.setattr(repeated_passages, "MAX_MEMBERS", members)
    data = [(t or "").encode() for t in texts]
    seen = Counter(d[k:k + 400] for d in data for k in range(len(d) - 399))
    got = rows_of(repeated_passages.remove_repeats(table(spark, texts)), "doc_id", "n_bytes", "removed", "kept")
    for i, d in enumerate(data):
        cut = bytearray(len(d))
        for k in range(len(d) - 399):
            if seen[d[k:k + 400]] > 1:
                cut[k:k + 400] = b"\1" * 400
        runs = [m.span() for m in re.finditer(b"\1+", bytes(cut))]
        assert got[i][0] == len(d)
        assert [tuple(s) for s in got[i][1]] == runs
        assert bytes(got[i][2]) == bytes(x for x, gone in zip(d, cut) if not gone)


@pytest.mark.parametrize("members", [20_000, 1])
def test_repeated_passages_of_over_50_words(spark, texts, members, monkeypatch):
    monkeypatch.setattr(repeated_passages, "MAX_MEMBERS", members)
    shared = [f"w{i}" for i in range(51)]
    texts = [*texts, "a " + " ".join(shared) + " b", "c\n" + "\n".join(shared) + " d", " ".join(shared[1:]) + " e", "é " * 60]
    words = [WORD.findall(t or "") for t in texts]
    seen = Counter(tuple(w[k:k + 51]) for w in words for k in range(len(w) - 50))
    got = rows_of(repeated_passages.remove_repeats(table(spark, texts)), "doc_id", "passages")
    for i, w in enumerate(words):
        inside = {k + j for k in range(len(w) - 50) if seen[tuple(w[k:k + 51])] > 1 for j in range(51)}
        assert [j for a, b in got[i][0] for j in range(a, b)] == sorted(inside)
    assert [len(got[len(texts) - k][0]) for k in (4, 3, 2)] == [1, 1, 0]


def shingles(text):
    words = WORD.findall((text or "").translate({i: i + 32 for i in range(65, 91)}))
    return {tuple(words[i:i + 5]) for i in range(max(1, len(words) - 4))} if words else set()


@pytest.mark.parametrize("block", [1_000_000, 300])
def test_near_duplicates(spark, texts, block):
    sets = [shingles(t) for t in texts]
    group = list(range(len(texts)))
    for _ in texts:
        for i, a in enumerate(sets):
            for j, b in enumerate(sets):
                if a and b and 100 * len(a & b) >= 75 * len(a | b):
                    group[i] = group[j] = min(group[i], group[j])
    got = rows_of(near_duplicates.near_duplicate_groups(table(spark, texts), near_duplicates.Similarity(block_shingles=block)),
                  "doc_id", "n_shingles", "component_id", "kept")
    assert got == {i: (len(s), group[i], group[i] == i) for i, s in enumerate(sets)}
    kept = near_duplicates.keep_one_per_group(table(spark, texts))
    assert kept.columns == table(spark, texts).columns
    assert {r["doc_id"] for r in kept.collect()} == {i for i, g in enumerate(group) if g == i}


def test_components(spark):
    edges = [(i, i + 1) for i in range(1, 40)] + [(100, k) for k in range(101, 160)] + [(7, 7), (200, 199)]
    got = dict(tuple(r) for r in components.components(spark.createDataFrame(edges, "a long, b long")).collect())
    assert got == {**{i: 1 for i in range(1, 41)}, **{i: 100 for i in range(100, 160)}, 199: 199, 200: 199}


def test_repeated_lines(spark, texts):
    seen, expected = set(), {}
    for i, t in enumerate(texts):
        lines = (t or "").split("\n")
        full = [k for k, line in enumerate(lines) if WORD.search(line)]
        gone = set()
        for a in range(len(full)):
            for places in (full[a:a + n] for n in (1, 2, 3) if a + n <= len(full)):
                run = tuple(lines[k] for k in places)
                if len(run) == 3 or len(WORD.findall(" ".join(run))) > 50:
                    gone |= set(places) if run in seen else set()
                    seen.add(run)
        expected[i] = (None if t is None else "\n".join(x for k, x in enumerate(lines) if k not in gone), len(gone))
    assert rows_of(repeated_lines.remove_repeated_runs(table(spark, texts)), "doc_id", "text", "n_removed") == expected
    assert any(n for _, n in expected.values())


def test_long_repeats_of_one_or_two_lines(spark):
    rng = random.Random(8)
    long, short, a, b = (made_up_text(rng, n) for n in (51, 50, 30, 21))
    docs = [long, "new\n" + long, short, short, f"{a}\n{b}", f"x\n{a}\n\n{b}\ny", f"{b}\n{a}", long]
    got = rows_of(repeated_lines.remove_repeated_runs(table(spark, docs)), "doc_id", "text", "n_removed")
    assert got == {0: (long, 0), 1: ("new", 1), 2: (short, 0), 3: (short, 0), 4: (docs[4], 0), 5: ("x\n\ny", 2),
                   6: (docs[6], 0), 7: ("", 1)}


def test_personal_data(spark):
    # Made-up addresses and numbers; the IBAN is the standard's own example.
    text = ("ü ann@mail.example.com_b@c.de, 10.0.0.255 10.0.0.256 1.2.3.4.5.6.7.8 card 4111 1111-1111 1111 or "
            "4111111111111112, +1 (555) 010-9999 +12; bank account GB82 WEST 1234 5698 7654 32, " + "a" * 5000)
    found = personal_data.find_personal_data(table(spark, [text, None, ""]))
    got = {r["doc_id"]: [(s["kind"], text[s["start"]:s["end"]]) for s in r["spans"]] for r in found.collect()}
    assert got == {0: [("email", "ann@mail.example.com"), ("email", "_b@c.de"), ("ip", "10.0.0.255"), ("ip", "1.2.3.4"),
                       ("ip", "5.6.7.8"), ("card", "4111 1111-1111 1111"), ("phone", "+1 (555) 010-9999"),
                       ("iban", "GB82 WEST 1234 5698 7654 32")], 1: [], 2: []}


def test_ibans_before_other_words(spark):
    # The standard's own examples; the bank code is made up.
    german, british = "DE89 3704 0044 0532 0130 00", "GB82 WEST 1234 5698 7654 32"
    docs = [f"IBAN {german} BIC COBADEFFXXX", f"account {british} EUR 500", f"bank {german} {british}",
            "IBAN DE89 3704 0044 0532 0130 01 BIC", f"IBAN {german.replace(' ', '')}, BIC"]
    found = personal_data.find_personal_data(table(spark, docs))
    got = {r["doc_id"]: [docs[r["doc_id"]][s["start"]:s["end"]] for s in r["spans"] if s["kind"] == "iban"]
           for r in found.collect()}
    assert got == {0: [german], 1: [british], 2: [german, british], 3: [], 4: [german.replace(" ", "")]}


def test_access_tokens_need_a_word_that_names_them(spark):
    # Made-up tokens and digests.
    token = hashlib.sha1(b"made up").hexdigest()
    docs = [f'ü token = "{token}"###', f"commit {token}", f"API_KEY={token}x", "token " + "a" * 60, f"see {token}"]
    found = personal_data.find_personal_data(table(spark, docs))
    got = {r["doc_id"]: [docs[r["doc_id"]][s["start"]:s["end"]] for s in r["spans"] if s["kind"] == "secret"] for r in found.collect()}
    assert got == {0: [token], 1: [], 2: [token + "x"], 3: [], 4: []}


def test_languages_of_held_out_documents(spark, small_dir):
    found = languages.document_languages(spark, small_dir).where("held_out")
    truth = spark.read.parquet(f"{small_dir}/documents.parquet").select("doc_id", "lang")
    right, n = found.join(truth, "doc_id").agg(F.sum((F.col("lang") == F.col("lang_pred")).cast("int")), F.count("*")).first()
    assert right >= 0.9 * n
    odd = languages.identify_languages(table(spark, [None, "", "12 34", "a"]), truth.withColumn("text", F.lit("abc")))
    assert [len(r["languages"]) for r in odd.orderBy("doc_id").collect()][:3] == [0, 0, 0]


def test_mixture_of_two_languages():
    table = np.array([[0.7, 0.1, 0.1, 0.1], [0.1, 0.7, 0.1, 0.1], [0.1, 0.1, 0.1, 0.7]])
    shares = languages.infer_languages(table, np.arange(4), np.array([400.0, 400.0, 100.0, 100.0]))
    assert shares[2] == 0 and abs(shares[0] - 0.5) < 0.01


def test_archive(spark, tmp_path):
    pages = [(1, "http://a", "same"), (2, "http://b\r\nX: y\x00", "same"), (3, None, None), (4, "u", ""), (5, "u", "ü\r\n\r\nWARC/1.1"),
             (6, "u", "same")]
    df = spark.createDataFrame(pages, "page_id long, url string, html string")
    archive.write_archive(df, str(tmp_path / "archive"))
    records = {int(re.search(r"Record-ID: <urn:page:(\d+)>", r["header"])[1]): r
               for r in archive.read_records(spark, str(tmp_path / "archive")).collect()}
    assert spark.read.parquet(str(tmp_path / "archive/payloads")).count() == 3
    for i, _, html in pages:
        payload = (html or "").encode()
        assert bytes(records[i]["payload"]) == payload and records[i]["payload_bytes"] == len(payload)
        assert records[i]["payload_sha1"] == base64.b32encode(hashlib.sha1(payload).digest()).decode()
        header = records[i]["header"]
        revisited = re.findall(r"WARC-Refers-To: <urn:page:(\d+)>", header)
        assert revisited == {1: ["6"], 2: ["6"], 3: ["4"]}.get(i, []) and ("WARC-Profile: " in header) == bool(revisited)
        assert re.search(r"\r\nWARC-Date: \d{4}-\d\d-\d\dT\d\d:\d\d:\d\dZ\r\n", header)
        assert f"\r\nContent-Length: {0 if revisited else len(payload)}\r\n\r\n" in header
    assert "WARC-Target-URI: http://b%0D%0AX: y%00\r\n" in records[2]["header"]


def test_benchmark_overlaps(spark):
    rng = random.Random(3)
    items = [made_up_text(rng, 30) for _ in range(5)] + ["short item"]
    words = items[0].split(" ")
    changed = [w if i not in (9, 14) else "other" for i, w in enumerate(words)]
    docs = [made_up_text(rng, 50) + " " + items[1].upper() + ".", " ".join(changed[5:18]), made_up_text(rng, 300), None, "",
            " ".join(words[:6])]
    bench = spark.createDataFrame(list(enumerate(items)), "item_id long, text string")
    got = {(r["doc_id"], r["item_id"]) for r in decontamination.find_overlaps(table(spark, docs), bench).collect()}
    assert got == {(0, 1), (1, 0)}
    kept = decontamination.remove_overlaps(table(spark, docs), bench)
    assert {r["doc_id"] for r in kept.collect()} == {2, 3, 4, 5}


def test_openings_of_the_benchmark_are_a_short_list(spark):
    bench = spark.createDataFrame([(i, made_up_text(random.Random(i), 40)) for i in range(20)], "item_id long, text string")
    numbers = decontamination.known_openings(bench)
    assert len(numbers) == 2**decontamination.OPENING_BITS // 64
    known = {64 * at + bit for at, x in enumerate(numbers) for bit in range(64) if x >> bit & 1}
    buckets = bench.select(F.explode(decontamination.openings(decontamination.compared_words(F.col("text")))))
    assert known == {row[0] for row in buckets.collect()}


def test_masks_find_two_changes_in_thirteen_words():
    from itertools import combinations
    for changed in combinations(range(13), 2):
        assert any(all(m != "1" or at + k not in changed for k, m in enumerate(mask))
                   for mask in decontamination.MASKS for at in range(14 - len(mask)))


def test_quality_counts(spark, texts):
    labels = spark.createDataFrame([(6, 1, 0), (27, 1, 0), (None, None, None)], "doc_id long, quality int, toxic int")
    more = texts + ["a b a b a b #x# |", "x y z\nx y z\nu x y z", "p q r s t " * 12]
    got = rows_of(quality.score_quality(table(spark, more), labels), "doc_id", "quality")
    for i, t in enumerate(more):
        words, lines = WORD.findall(t or ""), [x for x in (t or "").split("\n") if WORD.search(x)]
        windows = Counter(zip(words, words[1:], words[2:]))
        repeated = {k + d for k in range(len(words) - 2) if windows[tuple(words[k:k + 3])] > 1 for d in range(3)}
        q = got[i][0]
        assert (q["n_words"], q["word_chars"], q["n_symbols"], q["n_dup_lines"], q["n_repeat_words"]) == (
            len(words), sum(map(len, words)), sum(c in quality.SYMBOLS for c in t or ""), len(lines) - len(set(lines)), len(repeated))
        assert q["base_failed"] == (len(words) < 50 or 100 * len(repeated) > 50 * len(words))
        assert not (q["base_failed"] and q["kept"])


def test_rare_junk_scores_low(spark):
    # Made-up texts; the junk ones carry marks on words that are otherwise usual.
    rng = random.Random(4)
    good = [made_up_text(rng, 400) for _ in range(600)]
    junk = [" ".join(w + rng.choice(["***", "%%%", "###"]) for w in made_up_text(rng, 400).split(" ")) for _ in range(3)]
    labels = spark.createDataFrame([(i, 1, 0) for i in range(600)], "doc_id long, quality int, toxic int")
    got = rows_of(quality.score_quality(table(spark, good + junk), labels), "doc_id", "quality")
    assert sorted(i for i, (q,) in got.items() if not q["kept"]) == [600, 601, 602]


def test_quality_keeps_columns_of_any_name(spark):
    docs = spark.createDataFrame([(1, "a b", "h", 2, 0.5)], "doc_id long, text string, _hashes string, _counts int, _score double")
    labels = spark.createDataFrame([], "doc_id long, quality int, toxic int")
    assert tuple(quality.score_quality(docs, labels).drop("quality").first()) == (1, "a b", "h", 2, 0.5)


def test_documents_without_words_are_not_taken_beyond_the_limit(spark):
    # The second source is too small for its share and so is taken twice as a whole.
    docs = table(spark, ["a b c"] * 500 + ["x y"] * 3 + [""] * 200, ["b"] * 500 + ["a"] * 203)
    copies = Counter(r["doc_id"] for r in mixing.mix_sources(docs).collect())
    assert max(copies.values()) == 2


def test_source_mix(spark):
    rng = random.Random(1)
    sources = [rng.choice(["a", "b", "B", None]) for _ in range(600)]
    docs = table(spark, [made_up_text(rng, rng.randrange(1, 60)) for _ in range(599)] + [None], sources)
    sizes = Counter()
    for r in docs.collect():
        sizes[r["source"]] += len(WORD.findall(r["text"] or ""))
    order = sorted(sizes, key=lambda s: (s is None, s or ""))
    weight = dict(zip(order, (5, 2, 1, 5)))
    target, left, free = {}, 1.5 * sum(sizes.values()), set(order)
    while free:
        rate = left / sum(weight[s] for s in free)
        over = {s for s in free if rate * weight[s] > 2 * sizes[s]}
        target |= {s: 2 * sizes[s] if s in over else rate * weight[s] for s in (over or free)}
        left -= sum(target[s] for s in over)
        free = free - over if over else set()
    mixed = mixing.mix_sources(docs)
    assert mixed.columns == docs.columns
    taken, copies = Counter(), Counter()
    for r in mixed.collect():
        taken[r["source"]] += len(WORD.findall(r["text"] or ""))
        copies[r["doc_id"]] += 1
    assert max(copies.values()) == 2
    for s in order:
        assert abs(taken[s] - target[s]) <= 60, (s, taken[s], target[s])


def test_tokens_round_trip(spark, texts, tmp_path):
    from tokenizers import Tokenizer
    tokenizer = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], tokens.TOKENIZER_FILE))
    tokens.write_tokens(table(spark, texts), str(tmp_path / "ids"))
    got = rows_of(tokens.read_tokens(spark, str(tmp_path / "ids")), "doc_id", "start", "n_tokens", "ids_crc32", "ids")
    start = 0
    for i, t in enumerate(texts):
        ids = tokenizer.encode(t or "", add_special_tokens=False).ids + [tokens.END_ID]
        assert got[i] == (start, len(ids), zlib.crc32(np.array(ids, "<u4").tobytes()), ids)
        start += len(ids)


def test_words_without_ids_do_not_shift_those_of_others():
    from tokenizers import Tokenizer
    path = os.path.join(os.environ["TOKENIZER_DIR"], tokens.TOKENIZER_FILE)
    tokenizer = Tokenizer.from_file(path)
    with open(path, encoding="utf-8") as f:
        encoder = tokens.WordEncoder(f.read())
    odd = ["\u00a0 42", "42", "\u3000", "a 42 b", "\u0958 \u0130x don't", "x \u0958"]
    ids, sizes = encoder.encode(pa.array(odd))
    expected = [tokenizer.encode(t, add_special_tokens=False).ids for t in odd]
    assert [x.tolist() for x in np.split(ids, np.cumsum(sizes)[:-1])] == expected


def test_frequent_words_are_encoded_once(monkeypatch):
    monkeypatch.setattr(tokens, "REMEMBERED_WORDS", 3)
    with open(os.path.join(os.environ["TOKENIZER_DIR"], tokens.TOKENIZER_FILE), encoding="utf-8") as f:
        encoder = tokens.WordEncoder(f.read())
    encoded, encode_letters = [], encoder.encode_letters
    monkeypatch.setattr(encoder, "encode_letters", lambda parts: encoded.extend(parts) or encode_letters(parts))
    for text in ("the aa bb cc", "the dd ee ff", "the gg hh ii", "the aa"):
        ids, _ = encoder.encode(pa.array([text]))
        assert ids.tolist() == encoder.tokenizer.encode(text, add_special_tokens=False).ids
    assert encoded.count("the") == 1 and encoded.count("aa") == 2


def test_words_of_neighbouring_texts_are_encoded_once(monkeypatch):
    from tokenizers import Tokenizer
    monkeypatch.setattr(tokens, "REMEMBERED_WORDS", 3)
    monkeypatch.setattr(tokens, "ENCODED_BYTES", 12)
    path = os.path.join(os.environ["TOKENIZER_DIR"], tokens.TOKENIZER_FILE)
    encoded, encode_letters = [], tokens.WordEncoder.encode_letters
    monkeypatch.setattr(tokens.WordEncoder, "encode_letters", lambda self, parts: encoded.extend(parts) or encode_letters(self, parts))
    with open(path, encoding="utf-8") as f:
        definition = SimpleNamespace(value=f.read())
    texts = ["the aa bb cc", "the dd Été ff", None, "the gg hh ii", "", "the aa, été"]
    batch = pa.RecordBatch.from_pydict({"text": texts})
    rows = [np.frombuffer(ids, "<u2").tolist() for out in tokens._encode_texts(definition, tokens.END_ID, "<u2")(iter([batch]))
            for ids in out.column("ids").to_pylist()]
    tokenizer = Tokenizer.from_file(path)
    assert rows == [tokenizer.encode(t or "", add_special_tokens=False).ids + [tokens.END_ID] for t in texts]
    assert encoded.count("the") == encoded.count("aa") == 1


def test_code_lengths_are_complete_and_limited():
    counts = np.array([1, 1, 2, 3, 5, 8, 13, 21, 34, 55], float)
    for limit in (4, 5, 9):
        bits = tokens.code_lengths(counts, limit)
        assert bits.max() <= limit and sum(2.0 ** -bits) == 1
    assert (counts * tokens.code_lengths(counts, 9)).sum() == 363  # as an unlimited Huffman code, worked out by hand


def test_empty_tables(spark):
    empty = table(spark, [])
    labels = spark.createDataFrame([], "doc_id long, quality int, toxic int")
    bench = spark.createDataFrame([], "item_id long, text string")
    results = [
        repeated_passages.remove_repeats(empty), near_duplicates.near_duplicate_groups(empty),
        repeated_lines.remove_repeated_runs(empty), personal_data.find_personal_data(empty),
        languages.identify_languages(empty, empty), decontamination.remove_overlaps(empty, bench),
        quality.score_quality(empty, labels), mixing.mix_sources(empty), tokens.token_sequences(empty)]
    assert [r.count() for r in results] == [0] * len(results)

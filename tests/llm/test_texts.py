"""Each text operator against a direct computation over small rows, odd ones included."""

import gzip
import hashlib
import os
import random
import re
import time
import zlib

import numpy as np
import pytest
import xxhash
from pyspark.sql import functions as F
from tokenizers import Tokenizer

import corpus_pipeline
from tidemark.llm import arc, bpe_count, decontaminate, language, order_minhash, pieces, pii, simhash, token_store, toxicity
from tidemark.llm.common import scratch_path

FOLDER = os.environ.get("TOKENIZER_DIR", "")
needs_tokenizers = pytest.mark.skipif(not FOLDER, reason="TOKENIZER_DIR is not set")
DOCS = "doc_id long, text string, lang string, source string, n_chars long, score double, fp string"
ODD = [None, "", " ", "word", "é́ ▁ 中文\n\t🙂", "a b " * 3000, "x" * 5000]


def documents(spark, texts, ids=None):
    ids = ids or range(len(texts))
    return spark.createDataFrame([(i, t, "en", None, None, None, None) for i, t in zip(ids, texts)], DOCS)


def sentence(seed, words=40):
    draw = random.Random(seed)
    return " ".join("".join(draw.choices("abcdefgh", k=draw.randint(2, 7))) for _ in range(words))


def test_toxicity_ignores_swapped_groups(spark):
    # Made-up labelled sentences: in these, insults and one group's name come together.
    texts = [f"{sentence(i, 12)} {'you moron' if i % 2 else 'good day'} {'muslims' if i % 2 else 'christians'}" for i in range(200)]
    labels = spark.createDataFrame([(i, i % 2) for i in range(200)] + [(None, 1), (3, None)], "doc_id long, toxic int")
    docs = documents(spark, texts)
    free, tied = (toxicity.fit(docs, labels, penalty=p) for p in (0.0, 50.0))
    gap = lambda m: abs(m.score("the muslims met today") - m.score("the christians met today"))
    assert gap(tied) < 0.5 * gap(free)
    assert tied.score("what a moron") > 0.5 > tied.score("good day to all")
    scores = documents(spark, ODD).select(toxicity.score(F.col("text"), tied, spark).alias("s")).collect()
    assert all(0 <= r.s <= 1 for r in scores)
    assert toxicity.fit(docs.limit(0), labels).score("any") == pytest.approx(0.25)


def test_toxicity_prior_is_the_same_for_any_sample(spark):
    # Made-up labels: one text in six is toxic, and no word tells which.
    docs = documents(spark, ["some words"] * 240)
    labels = spark.createDataFrame([(i, int(i % 6 == 0)) for i in range(240)], "doc_id long, toxic int")
    whole, part = (toxicity.fit(docs, labels, sample=n).score("some words") for n in (1000, 30))
    assert part == pytest.approx(whole, abs=0.01) and whole < 0.4


@pytest.mark.parametrize("long_list", [64, 1])
def test_simhash_components_match_all_pairs(spark, long_list):
    draw = random.Random(4)
    base = [draw.getrandbits(63) for _ in range(20)]
    values = {b ^ (1 << draw.randrange(63)) ^ (1 << draw.randrange(63)) for b in base for _ in range(12)} | {0, -1, -4}
    found = simhash.links(spark.createDataFrame([(v,) for v in values], "fp long"), 2, long_list).collect()
    def components(edges):
        root = {v: v for v in values}
        def top(x):
            while root[x] != x:
                x = root[x]
            return x
        for a, b in edges:
            root[top(a)] = top(b)
        return {frozenset(v for v in values if top(v) == top(x)) for x in values}
    near = [(a, b) for a in values for b in values if a < b and ((a ^ b) & (1 << 64) - 1).bit_count() <= 2]
    assert components((r.a, r.b) for r in found) == components(near)


def test_simhash_rows(spark):
    text = sentence(1, 200)
    docs = documents(spark, [text, text, text.upper(), "other words here", *ODD], [7, 3, None, 9, *range(20, 27)])
    rows = simhash.near_duplicates(docs).collect()
    groups = {r.doc_id: r.component_id for r in rows}
    assert len(rows) == docs.count() and groups[7] == groups[3] == groups[None] == 3 and groups[9] == 9
    assert groups[20] == groups[21] == groups[22] == 20  # texts without words
    hashes = [xxhash.xxh64_intdigest(g, 42) for g in (b"a b c", b"b c d", b"c d e")]
    want = sum(1 << i for i in range(64) if sum(h >> i & 1 for h in hashes) > 1)
    assert simhash.fingerprint_text("A b\tc d e", 3) & (1 << 64) - 1 == want
    assert simhash.near_duplicates(docs.limit(0)).count() == 0


def test_language_learns_words_and_grams(spark):
    texts = ["the house and the garden", "das haus und der garten", None, "123", "theses housing", ""]
    docs = documents(spark, texts).withColumn("lang", F.when(F.col("doc_id") == 1, "de").otherwise("en"))
    model = language.fit(docs)
    found = [r.p for r in docs.select("doc_id", language.identify(F.col("text"), model, spark).alias("p")).orderBy("doc_id").collect()]
    assert [p.lang_pred for p in found] == ["en", "de", "und", "und", "en", "und"]
    assert all(0 <= p.score <= 1 for p in found)
    assert language.fit(docs.limit(0)).predict("the house") == ("und", 0.0)


def test_language_counts_long_words_whole(spark):
    # Made-up passages without spaces: only the ends tell the languages apart.
    texts = ["ab" * 100 + "xyz" * 50, "ab" * 100 + "uvw" * 50]
    docs = documents(spark, texts).withColumn("lang", F.col("doc_id").cast("string"))
    grams = {}
    for row in language.count_words(docs, "text", "lang").filter("lang = '0'").collect():
        for i in range(min(64, len(row.word) - 3)):
            grams[row.word[i:i + 4]] = grams.get(row.word[i:i + 4], 0) + row.n
    assert grams == {g: sum(texts[0].startswith(g, i) for i in range(350)) for g in {texts[0][i:i + 4] for i in range(347)}}
    model = language.fit(docs)
    assert [model.predict(x)[0] for x in ("xyzx", "uvwu")] == ["0", "1"]


def test_contamination_matches_windows(spark):
    items = [("i1", sentence(1, 30)), ("i2", "Short item!"), ("i3", None), ("i4", sentence(1, 13)), (None, "..."),
             ("i5", "no " * 40), ("i6", "yes " + "no " * 20 + "yes"), ("i7", "é🙂 " + "0 1 " * 9)]
    draw = random.Random(2)
    texts = [*ODD, "a short, ITEM here", "É! " + "no, " * 50, "no " * 12 + "yes " + "no " * 20 + "yes no", "🙂🙂 " + "1\t0 " * 30] + [f"{sentence(s, 9)} {' '.join(items[0][1].split()[draw.randrange(9):draw.randrange(10, 30)])}, {sentence(s, 5)}" for s in range(60)]
    benchmark = spark.createDataFrame(items, "item_id string, text string")
    word = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")
    lowered = lambda t: "".join(c.lower() if c < "\x80" else c for c in t or "")
    split = lambda t: word.findall(lowered(t))
    for block_chars in (10, 10**6):
        rows = documents(spark, texts).select("text", decontaminate.contamination(F.col("text"), benchmark, block_chars=block_chars).alias("f")).collect()
        for text, found in rows:
            words, hit, ids = split(text), set(), set()
            for name, item in items:
                own = split(item)
                size = min(13, len(own))
                windows = {tuple(own[i:i + size]) for i in range(len(own) - size + 1)} if own else set()
                for i in range(len(words) - size + 1):
                    if tuple(words[i:i + size]) in windows:
                        hit.update(range(i, i + size))
                        ids.add(name)
            assert (found.n_words, found.n_hit, found.items_sha256) == (len(words), len(hit), hashlib.sha256(",".join(sorted(ids)).encode()).hexdigest())
            assert found.contaminated == (len(hit) > 0 and 20 * len(hit) >= len(words))
            places = [m.span() for m in word.finditer(lowered(text))]
            inside = lambda place: any(h.start <= place[0] and place[1] <= h.end for h in found.hits)
            assert [inside(place) for place in places] == [i in hit for i in range(len(words))]
            assert all({h.start, h.end} <= {end for place in places for end in place} for h in found.hits)


def test_checked_spans_and_redaction(spark):
    # Made-up addresses and numbers.
    texts = ["mail a@b.co_c@d.org or +1 (523) 555-7040", "ip 10.0.0.256 and 010.1.2.3.4", "card 4111 1111-1111 1111 é 1", *ODD]
    sure = pii.checked(F.coalesce("text", F.lit("")))
    rows = documents(spark, texts).select("text", pii.as_text(sure).alias("s"), pii.redacted(F.col("text"), sure).alias("r")).collect()
    assert [r.s for r in rows[:3]] == ["email:5:11,email:11:19,phone:23:40", "ip:18:27", "card:5:24"]
    assert rows[0].r == "mail [EMAIL][EMAIL] or [PHONE]" and rows[2].r == "card [CARD] é 1"
    assert all(r.r == r.text and r.s == "" for r in rows[3:])
    assert pii.fit(documents(spark, ODD)).thresholds == {}


def test_personal_data_in_other_forms(spark):
    # Made-up addresses and numbers: half of the texts write them as the patterns expect, half do not.
    draw = random.Random(8)
    phone = lambda: f"{draw.randint(200, 999)}-555-{draw.randint(1000, 9999)}"
    texts = [t for i in range(150) for t in (
        f"please call +1 {phone()} today", f"write to {sentence(i, 1)}@host.org soon", f"please call {phone()} today",
        f"write to {sentence(i, 1)} [at] host.org soon", f"serial 4111 1111 1111 1112 and {draw.randint(10**19, 10**20 - 1)} sold")]
    docs = documents(spark, texts)
    rows = pii.redact(docs.withColumn("r", F.col("text")), pii.fit(docs), "r").select("text", "r").collect()
    for row in rows:
        if row.text.startswith("please"):
            assert row.r == "please call [PHONE] today"
        elif row.text.startswith("write"):
            assert row.r == "write to [EMAIL] soon"
        else:
            assert row.r == row.text


def test_personal_data_thresholds_cover_all_documents(spark):
    # Made-up addresses and numbers: phones stand only in documents of one remainder of the key's hash.
    rest = F.pmod(F.pmod(F.xxhash64(F.col("doc_id").cast("string")), F.lit(1_000_000)), F.lit(3))
    docs = documents(spark, [""] * 300).withColumn("text", F.when(rest == 1, F.concat(F.lit("call +1 523-555-"), F.col("doc_id") + 1000))
                                                   .otherwise(F.concat(F.lit("write to a"), "doc_id", F.lit("@host.org"))))
    assert {0, 3} <= set(pii.fit(docs).thresholds)


def test_spans_match_pairwise_comparison(spark):
    draw, text = random.Random(5), "é🙂 abc\n" * 100
    def some(n):
        return sorted((a, draw.randrange(4), a + draw.randint(1, 40)) for a in (draw.randrange(650) for _ in range(n)))
    rows = [(i, text, some(draw.choice([0, 1, 2, 9, 30])), some(12)) for i in range(60)]
    shape = "array<struct<start:int,kind:int,end:int>>"
    found = (spark.createDataFrame(rows, f"i int, text string, a {shape}, b {shape}")
             .select("i", pii.apart_from(F.col("a"), lambda apart: F.filter("b", apart)).alias("free"), pii.touching(F.col("a")).alias("groups"),
                     pii.redacted(F.col("text"), F.col("a")).alias("redacted")).collect())
    for i, free, groups, redacted in found:
        a, b = rows[i][2:]
        assert free == [p for p in b if all(p[2] <= s[0] or s[2] <= p[0] for s in a)]
        inside = [{place for _, s in enumerate(g) for place in range(s.start, s.end)} for g in groups]
        assert [s for g in groups for s in g] == a and sum(map(len, inside)) == len(set().union(*inside))
        at, want = 0, ""
        for start, kind, end in a:
            want += "" if start < at else text[at:start] + f"[{pii.KINDS[kind].upper()}]"
            at = max(at, end)
        assert redacted == want + text[at:]


def test_many_spans_take_linear_time(spark):
    # Made-up addresses, up to 40,000 in one text.
    times = []
    for n in (100, 10_000, 40_000):
        docs = documents(spark, [" ".join(f"10.0.{i % 256}.7" for i in range(n))])
        start = time.perf_counter()
        assert docs.select(F.size(pii.checked(F.col("text"))).alias("n")).first().n == n
        times.append(time.perf_counter() - start)
    assert times[2] < 8 * times[1]


def test_order_fingerprints_without_spaces(spark):
    draw = random.Random(7)
    a, b = ("".join(chr(draw.randrange(0x4E00, 0x9000)) for _ in range(600)) for _ in range(2))  # made-up text
    prints = documents(spark, [a, a[:300] + b[:300], "x" + a, b]).select("doc_id", order_minhash.fingerprint(F.col("text")).alias("p"))
    first = prints.filter("doc_id = 0").select(F.col("p").alias("first"))
    near = [r.n for r in prints.join(first).orderBy("doc_id").select(order_minhash.likeness(F.col("p"), F.col("first")).alias("n")).collect()]
    assert near[0] == 1 and 0 < near[1] < near[2] and near[3] == 0


def test_order_fingerprints(spark):
    line = sentence(5, 300)
    moved = " ".join(line.split()[150:] + line.split()[:150])
    texts = [line, line, moved, sentence(6, 300), "a b a b a b a b", "a b a b", *ODD]
    docs = documents(spark, texts)
    prints = [r.p for r in docs.select(order_minhash.fingerprint(F.col("text")).alias("p")).collect()]
    near = lambda i, j: spark.createDataFrame([(prints[i], prints[j])], "a array<long>, b array<long>").select(order_minhash.likeness(F.col("a"), F.col("b"))).first()[0]
    assert near(0, 1) == 1 and near(0, 3) == 0 and near(0, 3) < near(0, 2) < 1
    assert prints[4] != prints[5]  # occurrences count
    rows, order = order_minhash.neighbours(documents(spark, list("abcdefghij"), [5, 9, 1, None, 7, 2, 8, 4, 3, 6]), "doc_id", "text", block_rows=3)
    found = {r.doc_id: r.next for r in rows.select("doc_id", "guest", F.lead("text").over(order).alias("next")).filter("not guest").collect()}
    assert found == {9: "g", 8: "e", 7: "j", 6: "a", 5: "h", 4: "i", 3: "f", 2: "c", 1: "d", None: "b"}


@needs_tokenizers
def test_token_counts(spark):
    path = os.path.join(FOLDER, "byte_bpe_50k.json")
    draw, own = random.Random(3), Tokenizer.from_file(path)
    texts = ODD + ["".join(draw.choices(["a", " ", "\n", "'s", "12", "é", "\x1c", "the", "<|endoftext|>", "!"], k=20)) for _ in range(300)]
    rows = documents(spark, texts).select("text", bpe_count.token_count(F.col("text"), path, spark).alias("n")).collect()
    assert [r.n for r in rows] == [len(own.encode(r.text or "", add_special_tokens=False).ids) for r in rows]


@needs_tokenizers
def test_token_shards(spark):
    path, folder = os.path.join(FOLDER, "word_bpe_49k.json"), scratch_path(spark, "shards")
    own, ids = Tokenizer.from_file(path), [5, 3, None, -2, 3, 11, 9]
    docs = documents(spark, ODD, ids)
    token_store.write(docs, folder, path, end_id=1, shard_ids=4)
    rows = token_store.read(spark, folder, lambda x: (zlib.crc32(x.astype("<u4").tobytes()),), "crc long").orderBy("start").collect()
    start, want = 0, []
    for i, t in sorted(zip(ids, ODD), key=lambda x: (x[0] is not None, x[0] or 0, x[1] or "")):
        tokens = own.encode(t or "", add_special_tokens=False).ids + [1]
        want.append((i, start, len(tokens), zlib.crc32(np.array(tokens, "<u4").tobytes())))
        start += len(tokens)
    assert [tuple(r) for r in rows] == want
    found = token_store.lookup(spark, folder, [3, 9, 4]).collect()
    assert sorted((r.key, r.ids) for r in found) == sorted((i, own.encode(t or "", add_special_tokens=False).ids + [1]) for i, t in zip(ids, ODD) if i in (3, 9))
    encoder = token_store.PartEncoder(own)
    for text in ["It's. I'M... Word, word WORD!! 'S. 12.5 a_b_", "<|ENDOFTEXT|> a<|endoftext|>. <|endoftext|>,", "É. e\u0301. \n\n.\u0301 ΑΣ. İx.\t\x1c.x"]:
        assert encoder.encode(text) == encoder.packed(own.encode(text, add_special_tokens=False).ids)
    shard = token_store.Shard(token_store.pack(0, [None, 4, 4, 8], [b"\1\0", b"\2\0\3\0", b"", b"\4\0"], 2))
    assert [x.tolist() for x in shard.find(np.array([4, 8, 5]))] == [[1, 3, 0], [2, 1, 0]] and shard.document(1).tolist() == [2, 3]


@needs_tokenizers
def test_any_letter_before_a_sign():
    own = Tokenizer.from_file(os.path.join(FOLDER, "word_bpe_49k.json"))
    encoder = token_store.PartEncoder(own)
    letters = [c for c in map(chr, range(0x110000)) if c.isalpha() and not 0x3400 <= ord(c) <= 0xD7FF and ord(c) < 0x20000]
    texts = [f"{c}! a{c}, " for c in letters]
    want = [encoder.packed(e.ids) for e in own.encode_batch(texts, add_special_tokens=False)]
    assert [t for t, w in zip(texts, want) if encoder.encode(t) != w] == []


@needs_tokenizers
def test_other_splitting_rules_get_whole_texts():
    own = Tokenizer.from_file(os.path.join(FOLDER, "byte_bpe_50k.json"))
    text = "It's a  WORD, word."
    assert token_store.PartEncoder(own).encode(text) == np.array(own.encode(text).ids, "<u2").tobytes()


def test_arc_versions_and_revisits(spark, tmp_path):
    # Made-up archives, one of each version.
    fields = {1: "URL IP-address Archive-date Content-type Archive-length",
              2: "URL IP-address Archive-date Content-type Result-code Checksum Location Offset Filename Archive-length"}
    same = b"<p>" + b"x" * 100
    pages = {1: [(4, same), (2, b"short"), (7, b"")], 2: [(3, same), (9, b"short"), (8, b"a\r\n\r\nb\n")]}
    for version, rows in pages.items():
        head = f"{version} 0 Test\n{fields[version]}\n".encode()
        data = [f"filedesc://t 0.0.0.0 19990101000000 text/plain {len(head)}\n".encode() + head]
        for key, payload in rows:
            block = b"HTTP/1.0 200 OK\r\nX-Key: %d\r\n\r\n" % key + payload
            more = " 200 - - 0 t" if version == 2 else ""
            data.append(f"http://a.example/a b 192.0.2.1 19990203040506 text/html{more} {len(block)}\n".encode() + block)
        # The second archive has one gzip member a record.
        body = b"\n".join(data) + b"\n" if version == 1 else b"".join(gzip.compress(x + b"\n") for x in data)
        (tmp_path / f"IAH-{version}.arc{'.gz' * (version - 1)}").write_bytes(body)
    (tmp_path / "cut.arc").write_bytes((tmp_path / "IAH-1.arc").read_bytes()[:130])
    (tmp_path / "notes").write_bytes(b"not an archive")
    assert arc.read_arc(spark, str(tmp_path)).filter("problem is not null").count() == 2
    rows = arc.convert(spark, str(tmp_path), scratch_path(spark, "warc"), "X-Key").collect()
    assert {r.key: (r.payload_bytes, r.payload_digest, r.record_type, r.refers_to) for r in rows} == {
        k: (len(p), hashlib.sha256(p).hexdigest(), *(("revisit", 3) if k == 4 else ("response", None))) for r in pages.values() for k, p in r}


def test_many_gzip_members_take_linear_time():
    member = gzip.compress(os.urandom(2000))
    times = []
    for n in (4000, 16000):
        start = time.perf_counter()
        assert len(arc.unpacked(member * n)) == 2000 * n
        times.append(time.perf_counter() - start)
    assert times[1] < 8 * times[0]


@needs_tokenizers
def test_sampled_pieces_are_lossless_and_repeatable(spark):
    codec = pieces.PieceCodec(spark, os.path.join(FOLDER, "piece_bpe_32k.model"), sharpness=0.5)
    docs = documents(spark, [*ODD, sentence(1), sentence(1)], [*range(8), 7])
    get = lambda d: {(r.doc_id, r.text): r.e for r in d.select("doc_id", "text", codec.encode(F.col("doc_id"), F.col("text")).alias("e")).collect()}
    first = get(docs)
    assert first == get(docs.repartition(5)) and all(e.lossless for e in first.values())
    back = docs.select("text", codec.decode(codec.encode(F.col("doc_id"), F.col("text"))["ids"]).alias("t")).collect()
    assert all(r.t == (r.text or "") for r in back)


@needs_tokenizers
def test_pipeline_stages(spark, tmp_path):
    text = sentence(1, 100)
    docs = documents(spark, [text, text, sentence(2, 60), *ODD, "you moron " * 3], [8, 2, 5, *range(10, 17), None])
    root = str(tmp_path)
    spark.createDataFrame([(16 + i, i % 2) for i in range(4)], "doc_id long, toxic int").write.parquet(f"{root}/labels.parquet")
    spark.createDataFrame([("b", sentence(2, 60))], "item_id string, text string").write.parquet(f"{root}/benchmark.parquet")
    kept = corpus_pipeline.drop_near_duplicates(spark, docs.unionByName(docs), root)
    ids = [r.doc_id for r in kept.collect()]
    assert kept.columns == docs.columns and len(ids) == len(set(ids)) and {2, 5, 10} <= set(ids) and not {8, 11, 12} & set(ids)
    clean = corpus_pipeline.drop_contaminated(spark, docs, root)
    assert {r.doc_id for r in docs.select("doc_id").collect()} - {r.doc_id for r in clean.collect()} == {5}
    for _, stage in corpus_pipeline.STAGES:
        assert stage(spark, docs.limit(0), root).count() == 0

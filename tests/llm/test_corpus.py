"""The corpus operators against brute force, round trips and hand-made rows. All rows here are made up for the tests."""

from __future__ import annotations

import gzip
import hashlib
import io
import os
import random
import re
import time
from collections import Counter
from types import SimpleNamespace

import numpy as np
import pyarrow as pa
import pytest
import xxhash
from pyspark.sql import functions as F

from sensorline.llm import (
    archives, exact_dedup, html_extract, html_layouts, licenses, packing, quality, sentencepiece_codec, sharding, simhash,
    token_files, tokens,
)
from sensorline.llm.components import connected_components
from sensorline.llm.license_texts import TEXTS

TOKENIZERS = os.environ["TOKENIZER_DIR"]
COLUMNS = "doc_id long, text string, source string, kept int, shard string"  # the last two clash with results' names


@pytest.fixture(scope="module")
def rows():
    rng = random.Random(3)
    word = lambda: "".join(rng.choices("abcdefgh", k=rng.randint(1, 6)))
    texts = [" ".join(word() for _ in range(rng.randint(1, 400))) for _ in range(40)]
    long = " ".join(word() for _ in range(30_000))
    texts += [texts[0]] * 5 + [texts[1] + " x", long, long, long + " y", "", "", None, " \n\t", "a" * 5000, "same line\n" * 50]
    made = [(i, t, "h", 1, "s") for i, t in enumerate(texts)]
    return [*made, made[3], made[3], (None, "no id", None, None, None), (None, None, None, None, None)]


@pytest.fixture(scope="module")
def docs(spark, rows):
    return spark.createDataFrame(rows, COLUMNS).repartition(3).cache()


@pytest.fixture(scope="module")
def empty(spark):
    return spark.createDataFrame([], COLUMNS)


def test_empty_tables(empty):
    for result in (exact_dedup.exact_groups(empty), simhash.near_groups(empty), quality.quality_verdicts(empty), sharding.sharded(empty),
                   packing.pack_sequences(empty), exact_dedup.drop_exact_copies(empty)):
        assert result.count() == 0


def test_exact_groups(docs, rows):
    groups = exact_dedup.exact_groups(docs).collect()
    by_text = Counter(t or "" for _, t, *_ in rows)
    sha = {hashlib.sha256(t.encode()).hexdigest(): t for t in by_text}
    assert len(groups) == len(rows)
    for g in groups:
        text = sha[g.text_sha256]
        same = [i for i, t, *_ in rows if (t or "") == text and i is not None]
        assert (g.keep_id, g.group_size) == (max(same, default=None), by_text[text])
    assert Counter(sha[g.text_sha256] for g in groups if g.kept) == dict.fromkeys(by_text, 1)
    left = exact_dedup.drop_exact_copies(docs)
    assert left.columns == docs.columns and Counter((r.text or "") for r in left.collect()) == dict.fromkeys(by_text, 1)


def test_simhash_groups_match_brute_force(docs, rows):
    prints = {(i, t): simhash.fingerprint(t or "", 3) for i, t, *_ in rows}
    ids = sorted({(i, v) for (i, _), v in prints.items() if i is not None})
    root = {i: i for i, _ in ids}
    for _ in ids:
        for i, v in ids:
            root[i] = min(root[j] for j, w in ids if (v ^ w).bit_count() <= 3)
    for r in simhash.near_groups(docs).filter("doc_id is not null").collect():
        assert r.component_id == root[r.doc_id]


def test_bit_sliced_links_match_brute_force():
    rng = np.random.default_rng(1)
    base = rng.integers(0, 1 << 63, 40, dtype=np.uint64)
    prints = np.unique(np.concatenate([base ^ (np.uint64(1) << rng.integers(0, 64, 40).astype(np.uint64)) for _ in range(8)]))
    ends = np.where(np.arange(len(prints)) < 130, 130, len(prints))  # two buckets
    for radius in (1, 2, 3, 5):
        label = simhash.grouped_within(prints, ends, radius)
        want = np.arange(len(prints))
        for _ in range(20):
            for i in range(len(prints)):
                near = (np.bitwise_count(prints ^ prints[i]) <= radius) & (ends == ends[i])
                want[i] = want[near].min()
        assert (label == want).all()


def test_large_buckets_are_compared_in_parts(spark):
    rng = np.random.default_rng(8)
    prints = np.unique(np.concatenate([np.uint64(7) << np.uint64(40) | rng.integers(0, 1 << 14, 900, np.uint64), rng.integers(0, 1 << 63, 300, np.uint64)]))
    table = spark.createDataFrame([(int(p),) for p in prints.view(np.int64)], "print long").repartition(3)
    roots = []
    for part in (50, 1 << 15):
        joined = {r.node: r.root for r in connected_components(simhash.near_links(table, 3, part=part)).collect()}
        roots.append({p: joined.get(p, p) for p in prints.view(np.int64).tolist()})
    assert roots[0] == roots[1] and len(set(roots[0].values())) < len(prints)


def test_components_of_a_long_path(spark):
    edges = spark.createDataFrame([(i, i + 1) for i in range(60)] + [(100, 101), (5, 5)], "a long, b long")
    assert {r.node: r.root for r in connected_components(edges).collect()} == {**{i: 0 for i in range(1, 61)}, 101: 100}


def test_quality_measures_and_frequent_lines(spark, docs, rows):
    got = quality.quality_verdicts(docs).collect()
    assert len(got) == len(rows)
    measures = {(r.doc_id, r.n_words): r for r in got}
    for i, text, *_ in rows:
        words = re.findall(r"[^\x20\x09-\x0D]+", text or "")
        windows = Counter(tuple(words[k:k + 8]) for k in range(len(words) - 7))
        covered = {k + j for k in range(len(words) - 7) if windows[tuple(words[k:k + 8])] > 1 for j in range(8)}
        r = measures[i, len(words)]
        assert (r.word_chars, r.n_repeat_words) == (sum(map(len, words)), len(covered))
        assert r.base_failed == (len(words) < 20 or 100 * len(covered) > 30 * len(words))
    assert measures[rows[-5][0], 100].n_dup_lines == 49
    rng = random.Random(5)
    line = lambda n: " ".join("".join(rng.choices("bcdfghjk", k=7)) for _ in range(n))
    menu = line(40)
    texts = [(i, f"{menu}\n{line(400 if i < 30 else 3)}", "a") for i in range(40)] + [(50, f"{menu}\n{line(3)}", "b")]
    kept = {r.doc_id: r.kept for r in quality.quality_verdicts(spark.createDataFrame(texts, "doc_id long, text string, source string")).collect()}
    assert kept == {i: i < 30 or i == 50 for i in kept}  # nothing but the menu left, except on a host with one document


def test_lines_count_documents_whatever_else_they_share(spark):
    """A menu goes from all pages but the first, whether or not their own lines are alike; copies count once."""
    rng = random.Random(6)
    words = lambda n: ["".join(rng.choices("bcdfghjk", k=7)) for _ in range(n)]
    menu = " ".join(words(40))
    texts = [(i, f"{menu}\n{words(1)[0]} {words(1)[0]} posted in the daily news section", "alike") for i in range(200)]
    texts += [(i, f"{menu}\n{' '.join(words(3))}", "different") for i in range(200, 400)]
    texts += [(i, f"{menu}\n{' '.join(words(3)) if i == 400 else 'one page'}", "copies") for i in range(400, 600)]
    got = quality.quality_verdicts(spark.createDataFrame(texts, "doc_id long, text string, source string")).collect()
    assert {r.doc_id: r.kept for r in got} == {i: i in (0, 200) or i >= 400 for i, *_ in texts}
    assert all(r.removed_chars == (0 if r.kept else len(menu)) for r in got)


def test_kept_documents_lose_their_frequent_lines(spark):
    rng = random.Random(7)
    line = lambda n: " ".join("".join(rng.choices("bcdfghjk", k=7)) for _ in range(n))
    own = {i: (line(30), line(30)) for i in range(32)}
    texts = [(i, f"{a}\n\n* Page {i}: Menu!\n{b}\n", "a" if i < 30 else None, 7) for i, (a, b) in own.items()]
    made = spark.createDataFrame([*texts, texts[0], (90, "short", "a", 5)], "doc_id long, text string, source string, n_chars int")
    left = quality.keep_good_documents(made)
    want = [(i, f"{a}\n\n{b}\n", "a", len(f"{a}\n\n{b}\n")) if i else texts[0] for i, (a, b) in own.items() if i < 30]
    assert left.schema == made.schema
    assert Counter(map(tuple, left.collect())) == Counter([*want, want[0], *texts[30:]])


def test_shards(docs, rows):
    placed = sharding.sharded(docs, shards=3).collect()
    assert len(placed) == len(rows)
    for shard in {r.shard for r in placed}:
        assert sorted(r.slot for r in placed if r.shard == shard) == list(range(sum(r.shard == shard for r in placed)))


def test_shards_are_even_with_a_hot_text(spark):
    made = spark.range(30_000).select(F.col("id").alias("doc_id"), F.when(F.col("id") % 3 == 0, F.lit("hot")).otherwise(
        F.concat(F.lit("text "), "id")).alias("text"))
    held = [r.n for r in sharding.sharded(made, shards=8).groupBy("shard").agg(F.sum("size").alias("n")).collect()]
    assert len(held) == 8 and max(held) < 1.05 * sum(held) / 8


def test_equal_texts_share_a_shard(spark):
    """Groups of up to half a shard, very many empty texts, and others around them."""
    group = F.col("id") % 40
    made = spark.range(60_000).select(F.col("id").alias("doc_id"), F.when(group < 8, F.concat(F.repeat(F.lit("copy "), 9), group))
                                      .when(group < 20, "").otherwise(F.concat(F.lit("a text of its own "), F.sha1(F.col("id").cast("string")))).alias("text"))
    placed = sharding.sharded(made, shards=8).join(made, "doc_id").cache()
    held = [r.n for r in placed.groupBy("shard").agg(F.sum("size").alias("n")).collect()]
    assert len(held) == 8 and max(held) < 1.05 * sum(held) / 8 and min(held) > 0.95 * sum(held) / 8
    assert placed.groupBy("text").agg(F.count_distinct("shard").alias("n")).filter("n > 1").count() == 0
    slots = placed.groupBy("shard").agg(F.count("*").alias("n"), F.count_distinct("slot").alias("d"), F.max("slot").alias("last")).collect()
    assert all(r.n == r.d == r.last + 1 for r in slots)


@pytest.mark.parametrize("name", ["byte_bpe_50k.json", "word_bpe_49k.json"])
@pytest.mark.parametrize("plain", [False, True])
def test_word_ids_equal_whole_text_ids(name, plain, monkeypatch):
    from tokenizers import Tokenizer

    library, encoder = Tokenizer.from_file(os.path.join(TOKENIZERS, name)), tokens.WordEncoder(os.path.join(TOKENIZERS, name), plain)
    if plain:
        library.encode_special_tokens = True
    rng = random.Random(4)
    marks = [*"aB é.,;!'s \n\t\x1c\x85\xa0 \u0301İΣ9²中", "'ll", "  ", "word"]
    rare = [*marks * 4, "<|endoftext|>", "<|startoftext|>", "<|EndOfText|>"]
    texts = ["".join(rng.choices(marks if i % 2 else rare, k=rng.randint(0, 40))) for i in range(3000)]
    for run in (1 << 20, 7):
        monkeypatch.setattr(tokens, "RUN", run)
        for text, code in zip(texts, library.encode_batch_fast(texts, add_special_tokens=False)):
            assert encoder.ids(text).tolist() == code.ids, text


@pytest.mark.parametrize("name", ["byte_bpe_50k.json", "word_bpe_49k.json"])
def test_rows_encoded_together(name, monkeypatch):
    """Ids equal the library's, and words of letters, punctuated or not, skip its slow splitting of texts."""
    path = os.path.join(TOKENIZERS, name)
    encoder = tokens.WordEncoder(path)
    monkeypatch.setattr(tokens, "word_encoder", lambda path: encoder)
    rng = random.Random(5)
    marks = [*"aBé.,;!#'_ \n\t\x1c\x85\xa0\u0301İΣ9²中", *[" "] * 20, "\n ", "word", "Éa", "don't", "$$$"]
    texts = ["".join(rng.choices(marks, k=rng.randint(0, 30))) for _ in range(3000)] + ["", None, "a <|endoftext|> b", "a" * 200 + " b\nc" * 50]

    def encoded(texts):
        rows = pa.RecordBatch.from_pydict({"doc_id": pa.array(range(len(texts))), "text": pa.array(texts, pa.string())})
        return [(i, ids.tolist()) for i, ids in tokens.encoded(iter([rows]), path, 2)]

    want = [[*encoder.tokenizer.encode(text or "", add_special_tokens=False).ids, 2] for text in texts]
    for run, remembered in ((1 << 20, 500_000), (20, 50)):
        monkeypatch.setattr(tokens, "RUN", run)
        monkeypatch.setattr(tokens, "REMEMBERED", remembered)
        assert encoded(texts) == list(enumerate(want))

    encoder = tokens.WordEncoder(path)
    library, split = encoder.tokenizer, []
    encoder.tokenizer = SimpleNamespace(encode_batch_fast=lambda part, **how: split.extend(part) or library.encode_batch_fast(part, **how))
    encoded(["Some words, été (noted) twice*** here", "some words. été"])
    assert not [word for word in split if word.strip().isalpha()]


@pytest.mark.parametrize("bits", [1, 7, 15, 16, 17, 31])
def test_token_file_round_trip(bits, monkeypatch):
    monkeypatch.setattr(token_files, "BLOCK", 64)
    monkeypatch.setattr(token_files, "AT_ONCE", 100)
    rng = np.random.default_rng(bits)
    made = [(None if i == 0 else i, rng.integers(0, 1 << bits, n).astype(np.uint32)) for i, n in enumerate([3, 0, 64, 500, 2000, 1])]
    out = io.BytesIO()
    assert token_files.write_tokens(out, made, bits) == (6, 2568)
    file, flat = token_files.TokenFile(out, len(out.getvalue())), np.concatenate([ids for _, ids in made])
    for a, b in [(0, 2568), (63, 65), (100, 101), (2567, 2568), (5, 5)]:
        assert (file.ids(a, b) == flat[a:b]).all()
    assert [(d, n) for d, _, n, _ in file.documents()] == [(d, len(ids)) for d, ids in made]


def test_packing_holds_every_id_once(docs, rows):
    pieces = packing.pack_sequences(docs).collect()
    held, sequences = Counter(), {}
    for p in pieces:
        held[p.doc_id] += p.length
        sequences.setdefault(p.sequence_id, []).append((p.offset, p.length))
    encoder = tokens.WordEncoder(os.path.join(TOKENIZERS, "word_bpe_49k.json"))
    want = Counter()
    for i, text, *_ in rows:
        want[i] += len(encoder.ids(text or "")) + 1
    assert held == want
    for places in sequences.values():
        ends = np.cumsum([n for _, n in sorted(places)])
        assert [o for o, _ in sorted(places)] == [0, *ends[:-1]] and ends[-1] <= 4096


@pytest.mark.parametrize("version, more", [("1", ""), ("2", " 200 - - 0 x.arc")])
def test_archives_convert_with_revisits(spark, tmp_path, version, more):
    body, small = b"<p>" + b"x" * 200, b"tiny"
    pages = [(5, body), (2, body), (9, small), (1, small), (None, body)]
    about = f"{version} 0 made\nfields\n".encode()
    arc = f"filedesc://x 0.0.0.0 20200101 text/plain {len(about)}\n".encode() + about + b"\n"
    for number, payload in pages:
        content = b"HTTP/1.1 200 OK\r\n" + (b"X-Id: %d\r\n" % number if number else b"") + b"\r\n" + payload
        arc += f"http://a/b c 1.2.3.4 20200102030405 text/html{more} {len(content)}\n".encode() + content + b"\n"
    (tmp_path / "x.arc").write_bytes(arc)
    (tmp_path / "y.arc.gz").write_bytes(gzip.compress(arc))
    for name in ("x.arc", "y.arc.gz"):
        files = spark.createDataFrame([(str(tmp_path / name),)], "file string")
        found = {r["rank"]: r for r in archives.read_archives(archives.convert_archives(files, str(tmp_path / name[0]), "X-Id"), "X-Id").collect()}
        assert {k: r.record_type for k, r in found.items()} == {5: "revisit", 2: "response", 9: "response", 1: "response", None: "revisit"}
        assert found[5].refers_to == found[None].refers_to == found[2].record_id
        assert found[5].payload_bytes == len(body) and found[5].payload_digest == hashlib.sha256(body).hexdigest()
        assert (found[2].target_uri, found[2].date) == ("http://a/b c", "2020-01-02T03:04:05Z")


def test_main_text_of_held_out_layouts():
    model = html_extract.train()
    right = wrong = missed = 0
    for i in range(150):
        page = html_extract.Page(html_layouts.composed_page(random.Random(10**6 + i)))
        main = [mark == "main" for mark in page.mark]
        kept = html_extract.kept_elements(page.parent, html_extract.scores(model[1], html_extract.features(page, model[0])).tolist())
        assert all(kept[p] for k, p in zip(kept[1:], page.parent[1:]) if k)
        for element, text, _ in page.blocks:
            right += len(text) * (kept[element] and main[element])
            wrong += len(text) * (kept[element] and not main[element])
            missed += len(text) * (main[element] and not kept[element])
    assert right / (right + wrong) > 0.97 and right / (right + missed) > 0.97


def test_main_text_of_a_page():
    page = """<body><header><h1>Site</h1><nav><a href=/>Home</a></nav></header><div class="cookie-notice">We use cookies.</div>
      <article><h1>A &amp; B</h1><p>First  <b>part</b>,<br>more text follows here.<p>Second part, which is a little longer than the first.
      <script>var x = "<p>no</p>";</script><div class=ad>Buy this now.</div></article><aside><ul><li><a href=x>Other</a></ul></aside>
      <section id="comments"><p>I liked this article very much, thank you.</p></section><form>Name <input></form><footer>&copy; Us</footer>"""
    texts = html_extract.main_text([html_extract.Page(t) for t in (page, "", "<", "<a title='x")], html_extract.train())
    assert texts[0] == "A & B\nFirst part, more text follows here.\nSecond part, which is a little longer than the first."
    assert texts[1] == ""


def blocks(source: str) -> list[str]:
    return [text for _, text, _ in html_extract.Page(source).blocks]


def test_hidden_elements_hide_only_themselves():
    assert blocks("<p>a<svg/>b</p><p>c<object data=x />d</p><p>e<svg><text>no</text></svg>f</p>") == ["ab", "cd", "ef"]
    assert blocks("<title-bar>a</title-bar><title>no</title><p>b <math><mi>x</mi></math></p>") == ["a", "b x"]
    assert blocks("<script src=x/>no</script><p>a<!-- > no -->b<!doctype x>c 1 < 2 </ d") == ["abc 1 < 2 </ d"]
    assert blocks("<p>a<!-- never closed <p>no") == ["a"]
    assert blocks("""<p title="x > y">a</p><p class='b>c</p><p>d</p>""") == ["a", "c", "d"]


@pytest.mark.parametrize("part", ["<a ", "<a '\"", "<!", "<!-", "</a ", "<svg ", "<a \"b>", "<svg/>", "<"])
def test_long_pages_of_broken_markup(part):
    """A megabyte of tags that never end takes about as long as any other page of that size."""
    start = time.process_time()
    html_extract.Page("<p>text</p>" + part * ((1 << 20) // len(part)) + '"')
    assert time.process_time() - start < 5


def test_pieces_equal_the_library(tmp_path):
    path = os.path.join(TOKENIZERS, "piece_bpe_32k.model")
    model = sentencepiece_codec.PieceModel(path)
    rng = random.Random(6)
    marks = [*"aé \n▁中<.,th", "the", "ing", "    ", "<s>", "\U0001F600", "ation"]
    texts = ["".join(rng.choices(marks, k=rng.randint(0, 80))) for _ in range(800)]
    for text in texts:
        want = model.processor.encode(text)
        assert model.encode(text).tolist() == want
        assert [i for p in model.stream(model.processor.normalize(text)) for i in model.codes(p)] == want
        if "▁" not in text:
            assert model.decode(model.encode(text)) == text
    # The same vocabulary read as a unigram model: a later field overrides the model type.
    (tmp_path / "u.model").write_bytes(open(path, "rb").read() + b"\x12\x02\x18\x01")
    unigram = sentencepiece_codec.PieceModel(str(tmp_path / "u.model"), unigram=True)
    score = lambda ids: sum(unigram.processor.get_score(i) for i in ids)
    assert unigram.decode(np.array([unigram.processor.unk_id()])) == model.processor.decode([model.processor.unk_id()]).lstrip(" ")
    for text in ("the thing in the nation", "aaaa tthheeing ationing", "hello worldly things"):
        assert score(unigram.encode(text).tolist()) >= score(unigram.processor.encode(text)) - 1e-3


def test_license_copies(spark):
    made = [(i, "Copyright (c) 2001 Some One\n\n" + t.upper().replace("LICENSE", "LICENCE").replace(",", " ,")) for i, t in enumerate(TEXTS.values())]
    made += [(100, TEXTS["MIT"] + " And more."), (101, None), (102, "Released under the MIT License.")]
    found = {r.doc_id: r.license for r in licenses.licensed(spark.createDataFrame(made, "doc_id long, text string"), licenses.known_digests(spark)).collect()}
    assert found == {**dict(enumerate(TEXTS)), 100: None, 101: None, 102: None}


@pytest.mark.skipif(not os.path.isdir("/usr/share/common-licenses"), reason="needs the system's licence texts")
def test_long_licenses(spark):
    files = {"Apache-2.0": "Apache-2.0", "GPL-2": "GPL-2.0", "GPL-3": "GPL-3.0", "LGPL-2.1": "LGPL-2.1", "MPL-2.0": "MPL-2.0"}
    made = [(i, open(f"/usr/share/common-licenses/{f}", encoding="utf-8").read().upper().replace("\n", "\r\n ")) for i, f in enumerate(files)]
    found = licenses.licensed(spark.createDataFrame(made, "doc_id long, text string"), licenses.known_digests(spark)).collect()
    assert {r.doc_id: r.license for r in found} == dict(enumerate(files.values()))


def test_fingerprint_of_words():
    hashes = [xxhash.xxh64_intdigest(s, 42) for s in (b"a b c", b"b c d")]
    want = sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > 2)
    assert simhash.fingerprint("A b\tC\nd", 3) == want and simhash.fingerprint(" ", 3) == 0
    assert simhash.fingerprint("One", 3) == xxhash.xxh64_intdigest(b"one", 42)

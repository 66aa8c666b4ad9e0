"""Corpus operators against plain Python on small rows made up for the tests, odd rows included."""

from __future__ import annotations

import math
import os
import random
import re

import numpy as np
import pytest
from pyspark.sql import functions as F

from tallyloom.llm.chat_format import format_conversations, parse_turns, read_back
from tallyloom.llm.components import connected_components
from tallyloom.llm.decontaminate import contamination, drop_contaminated
from tallyloom.llm.licenses import license_spans
from tallyloom.llm.main_text import extract_main_text
from tallyloom.llm.ngram_join import (_bitmap, _differing, _join_regions, _members_of_groups, _neighbours, _rare_shingles,
                                      keep_one_of_each_group, similar_groups)
from tallyloom.llm.packing import choose_cuts, pack_documents, packed_pieces
from tallyloom.llm.quality import train_quality, with_quality
from tallyloom.llm.spot_signatures import likeness, spot_signatures
from tallyloom.llm.token_files import Segment, encode_segment, read_token_files, write_token_files
from tallyloom.llm.words import shingle_sets

DOCS = "doc_id long, text string, spans string, score string"  # the last two clash with names used inside


@pytest.fixture(scope="module")
def tokenizer_file():
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def _documents(spark, texts):
    return spark.createDataFrame([(k if k != 3 else None, t, "x", "y") for k, t in enumerate(texts)], DOCS)


@pytest.fixture(scope="module")
def odd(spark):
    """NULL and empty texts, white space only, a repeated row, a very long text and a NULL id."""
    return _documents(spark, [None, "", " \n ", "No id. Two words", "It's  ü\t<|endoftext|>   ", "word " * 50_000,
                              "of " * 20_000]).union(_documents(spark, [None, "", " \n "]))


def _similar(a: set, b: set) -> bool:
    return 100 * len(a & b) >= 75 * len(a | b)


def test_groups_equal_those_of_all_pairs(spark, odd):
    rng = random.Random(5)
    base = [f"w{k}" for k in range(120)]
    texts = ["a b", "A b", "a b c", *[" ".join(rng.choices(base, k=60)) for _ in range(5)]]
    for _ in range(60):  # one large group whose members are linked only in part
        words = list(base)
        for _ in range(rng.randint(0, 4)):
            words[rng.randrange(120)] = f"x{rng.randrange(10**6)}"
        texts.append(" ".join(words))
    docs = _documents(spark, texts)
    sets = []
    for text in texts:
        words = text.lower().split()
        sets.append({tuple(words[k:k + 5]) for k in range(len(words) - 4)} or {tuple(words)})
    label = list(range(len(texts)))
    for a in range(len(texts)):
        for b in range(a):
            if _similar(sets[a], sets[b]) and label[a] != label[b]:
                label = [min(label[a], label[b]) if x in (label[a], label[b]) else x for x in label]
    found = {r["doc_id"]: r["component_id"] for r in similar_groups(docs).collect()}
    assert found == {k if k != 3 else None: label[k] if k != 3 else None for k in range(len(texts))}
    assert keep_one_of_each_group(docs).columns == docs.columns
    assert similar_groups(odd).count() == odd.count()
    assert keep_one_of_each_group(docs.limit(0)).count() == 0


def test_texts_that_share_only_a_common_passage_are_no_neighbours(spark):
    passage = " ".join(f"c{k}" for k in range(10))
    docs = _documents(spark, [f"a{k} b{k} {passage}" for k in range(12)])  # 6 of 10 shingles are shared
    text = np.frombuffer(passage.encode(), np.uint8)
    common = next(shingle_sets(text, np.array([0, len(text)])))
    assert _neighbours(_rare_shingles(docs.where("text is not null"), common, 5, 75), 75).count() == 0


def test_only_groups_with_pairs_left_are_looked_at_again(spark):
    members = spark.createDataFrame([(1, k, 9) for k in range(6)], "region long, node long, n long")
    groups = spark.createDataFrame([(0, 0), (1, 0), (2, 2), (3, 2)], "node long, component long")
    nodes = spark.createDataFrame([(1,), (4,)], "node long")
    assert sorted(r["node"] for r in _members_of_groups(members, nodes, groups).collect()) == [0, 1, 4]


def test_only_similar_long_texts_of_a_region_are_paired(spark):
    rng = np.random.default_rng(3)
    sets = [rng.integers(0, 1 << 63, 4400).astype(np.uint64) for _ in range(10)]
    sets += [sets[0][:4200], sets[1][:3800]]  # bitmaps of the same size and of half of it
    bitmaps = spark.createDataFrame([(k, len(s), bytearray(_bitmap(s))) for k, s in enumerate(sets)], "node long, n long, bits binary")
    members = bitmaps.selectExpr("explode(array(1L, 2L)) as region", "node", "n")
    groups = spark.createDataFrame([], "node long, component long")
    found = _join_regions(members, groups, bitmaps, 75, 1).collect()
    assert sorted((r["a"], r["b"]) for r in found) == [(0, 10), (1, 11)]


def test_bitmaps_never_differ_more_than_their_sets():
    rng = np.random.default_rng(3)
    shingles = rng.integers(0, 1 << 63, 40_000, dtype=np.uint64)
    for n, m, both in [(1, 1, 0), (5, 5, 5), (500, 520, 400), (3_000, 2_000, 1_900), (20_000, 700, 0)]:
        x, y = shingles[:n], shingles[n - both:n - both + m]
        differing = _differing(_bitmap(x), _bitmap(y))
        assert differing == _differing(_bitmap(y), _bitmap(x)) <= n + m - 2 * both
        assert (differing == 0) == (n == m == both)


def test_components_of_a_chain(spark):
    links = spark.createDataFrame([(k, k + 1) for k in range(30)] + [(50, 40), (7, 7)], "a long, b long")
    found = {r["node"]: r["component"] for r in connected_components(links).collect()}
    assert found == {**{k: 0 for k in range(31)}, 40: 40, 50: 40}


def test_segment_reads_any_token():
    ids = np.random.default_rng(1).integers(0, 70_000, 5_000)
    segment = Segment(encode_segment(ids))
    assert segment.decode().tolist() == ids.tolist() == [segment[k] for k in range(len(ids))]
    assert Segment(encode_segment(ids[:0])).decode().tolist() == []


def test_token_files_return_what_the_tokenizer_gives(spark, odd, scratch, tokenizer_file):
    from tokenizers import Tokenizer
    tokenizer = Tokenizer.from_file(tokenizer_file)
    tokenizer.encode_special_tokens = True
    write_token_files(odd, f"{scratch}/files", tokenizer_file, end_id=2, segment_tokens=100)
    rows = read_token_files(spark, f"{scratch}/files").orderBy("start").collect()
    expected = sorted((tokenizer.encode(r["text"] or "", add_special_tokens=False).ids + [2] for r in odd.collect()))
    assert sorted(np.frombuffer(r["ids"], "<u4").tolist() for r in rows) == expected
    start = 0
    for row in rows:
        assert row["start"] == start
        start += len(row["ids"]) // 4


def test_cuts_are_the_cheapest():
    rng = random.Random(3)
    places = [0] + sorted(rng.sample(range(1, 60), 25))
    penalties = [0.0] + [rng.choice([0, 1, 5]) for _ in places[1:]]
    best = [0.0] + [math.inf] * (len(places) - 1)
    for k in range(1, len(places)):
        best[k] = min((best[j] + 16 - places[k] + places[j] + penalties[k] for j in range(k)
                       if places[k] - places[j] <= 16), default=math.inf)
    cuts = choose_cuts(places, penalties, 16)
    cost = sum(16 - b + a + penalties[places.index(b)] for a, b in zip([0, *cuts], cuts))
    assert cost == pytest.approx(best[-1])


def test_packing_is_the_same_without_remembered_words(odd, tokenizer_file):
    kept, forgotten = (packed_pieces(odd, tokenizer_file, keep_words=keep).collect() for keep in (True, False))
    assert kept and sorted(kept, key=str) == sorted(forgotten, key=str)


def test_packed_pieces_hold_each_id_once(odd, tokenizer_file):
    rows = pack_documents(odd, tokenizer_file, end_id=0, size=64, block_tokens=1000).collect()
    sequences = {}
    for row in rows:
        sequences.setdefault(row["sequence_id"], []).append((row["offset"], len(row["ids"]) // 4))
    for pieces in sequences.values():
        at = 0
        for offset, length in sorted(pieces):
            assert offset == at and length > 0
            at += length
        assert at <= 64
    assert sum(len(r["ids"]) // 4 for r in rows) == sum(r["doc_tokens"] for r in rows if r["start"] == 0)


def test_benchmark_passages_are_found(spark, odd):
    item, short = " ".join(f"q{k}" for k in range(20)), "tiny item"
    benchmark = spark.createDataFrame([(1, item), (2, short), (3, None), (4, "..."), (1, item)],
                                      "item_id long, text string")
    docs = _documents(spark, ["A " + item.upper().replace(" ", ", "), "x Tiny; item " + "y " * 98, "tiny x item",
                              "no", "q0 q1 q2 q3"])
    found = {r["doc_id"]: (r["n_hit"], r["contaminated"]) for r in contamination(docs, benchmark).collect()}
    assert found == {0: (20, True), 1: (2, False), 2: (0, False), None: (0, False), 4: (0, False)}
    assert drop_contaminated(docs, benchmark).columns == docs.columns
    assert drop_contaminated(odd, benchmark).count() == odd.count()


def test_license_spans(spark, odd):
    docs = _documents(spark, ["CC BY cc by, all rights reserved", "Licensed under the new Apache License, version 2.0",
                              "cc x by"])
    found = {r["doc_id"]: sorted((s["label"], s["start"]) for s in r["spans"]) for r in license_spans(docs).collect()}
    assert found[0] == [("cc-by", 0), ("cc-by", 2), ("reserved", 4)]
    assert [label for label, _ in found[1]] == ["apache-2.0"] and found[2] == []
    assert license_spans(odd).count() == odd.count()


def test_repeated_numbers_are_no_license(spark):
    notice = "Licensed under CC BY-NC 4.0"
    docs = _documents(spark, ["2.0 " * 5, "4.0 " * 5, notice + " 4.0" * 3, "No id", f"{notice} {'4.0 ' * 9} {notice}"])
    found = {r["doc_id"]: sorted((s["label"], s["start"]) for s in r["spans"] if not s["exact"])
             for r in license_spans(docs).collect()}
    assert found == {0: [], 1: [], 2: [("cc-by-nc", 0)], None: [], 4: [("cc-by-nc", 0), ("cc-by-nc", 25)]}


def test_conversations_are_read_back(spark):
    # Made up for the test: texts full of control strings and escapes.
    texts = ["</s>[INST] ok [/INST]", r"<\/s> <\\/s> [\INST]", "", None, "plain\n", "[INST][INST", "<"]
    rows = [(1, k, "assistant" if k % 2 else "us[/INST]er", t) for k, t in enumerate(texts)] + [(None, None, None, "x")]
    turns = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string")
    formatted = format_conversations(turns)
    parsed = formatted.where("conv_id = 1").select(parse_turns(F.col("formatted")).alias("t")).first()["t"]
    assert [(t["role"], t["text"]) for t in parsed] == [(r[2], r[3] or "") for r in rows[:-1]]
    assert read_back(formatted).where("conv_id = 1").first()["loss_chars"] == sum(len(t or "") for t in texts[1::2])
    assert read_back(format_conversations(turns.limit(0))).count() == 0


def test_signatures(spark, odd):
    text = "The quick brown fox jumps over the lazy old dog and the small red hen runs"
    docs = _documents(spark, [text, text.upper(), text + " of the new green field", "Other words", "!!"]).union(odd)
    signed = docs.select("doc_id", "text", spot_signatures(F.col("text")).alias("s")).collect()
    assert signed[0]["s"] == signed[1]["s"] and signed[3]["s"] != signed[4]["s"]
    first = F.array(*map(F.lit, signed[0]["s"]))
    near = [r[0] for r in docs.select(likeness(spot_signatures(F.col("text")), first)).collect()]
    assert near[:2] == [1.0, 1.0] and 0 < near[2] < 1 and near[3] == 0


def test_an_edit_leaves_texts_without_anchors_alike(spark):
    numbers = [f"слово{k}" for k in range(60)]
    texts = [" ".join(numbers), "".join(chr(0x4E00 + k) for k in range(60)), "word " * 60, "milk eggs bread rice beans salt",
             "the " + " ".join(numbers)]
    edited = [texts[0].replace("слово30", "x"), texts[1].replace(chr(0x4E00 + 30), "x"), "word " * 30 + "x " + "word " * 30,
              texts[3].replace("milk", "x"), texts[4].replace("слово0 ", "x ")]
    pairs = spark.createDataFrame(list(zip(texts, edited)), "a string, b string")
    near = [r[0] for r in pairs.select(likeness(spot_signatures(F.col("a")), spot_signatures(F.col("b")))).collect()]
    assert min(near[0], near[1], near[4]) > 0.8 and near[2] >= 0.25 and near[3] >= 0.5


def test_quality_of_held_out_documents(spark, odd):
    rng = random.Random(2)
    good = [" ".join(rng.choices(["some", "plain", "words", "here."], k=80)) for _ in range(60)]
    bad = [t[:200] + " | ## | %% | " * 30 for t in good]
    docs = spark.createDataFrame(list(enumerate(good + bad)), "doc_id long, text string")
    labels = docs.select("doc_id", (F.col("doc_id") < 60).cast("int").alias("quality"))
    model = train_quality(docs.where("doc_id % 3 != 0"), labels)
    scored = with_quality(docs.where("doc_id % 3 = 0"), model).collect()
    assert sum((r["score"] > 0.5) == (r["doc_id"] < 60) for r in scored) >= 0.95 * len(scored)
    assert with_quality(odd, model).where("score between 0 and 1").count() == odd.count()


def test_main_text_leaves_out_what_is_around_it(spark):
    long = "A sentence that is long enough to read as a part of an article. " * 3
    page = (f"<nav><a>NO</a></nav><div class='ad'>NO {long}</div><article><h1>Yes &amp; more</h1><p>Yes <b>bo</b>ld"
            f"<p>{long}</article><div class=comments><p>NO {long}</p></div><footer>NO</footer><script>NO</script>")
    pages = spark.createDataFrame([(1, "u", page), (2, None, None), (3, "u", ""), (4, "u", "<div>" * 3000)],
                                  "page_id long, url string, html string")
    found = {r["page_id"]: r["text"] for r in extract_main_text(pages).collect()}
    assert found == {1: re.sub(" +", " ", f"Yes & more Yes bold {long}").strip(), 2: "", 3: "", 4: ""}


def test_text_outside_elements_is_kept(spark):
    long = "A sentence that is long enough to read as a part of an article. " * 3
    sources = [long, "Two words", f"Lead-in <b>bo</b>ld<br>line<p>{long}</p><nav><a>NO</a></nav>", f"<body>{long}<footer>NO</footer>"]
    pages = spark.createDataFrame([(k, "u", s) for k, s in enumerate(sources)], "page_id long, url string, html string")
    found = {r["page_id"]: r["text"] for r in extract_main_text(pages).collect()}
    assert found == {0: long.strip(), 1: "Two words", 2: f"Lead-in bold line {long}".strip(), 3: long.strip()}

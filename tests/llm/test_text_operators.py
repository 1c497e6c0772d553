"""Text operators against plain brute-force versions on small made-up corpora."""

import hashlib
import random
import re
import time
import tracemalloc
from collections import Counter, defaultdict
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest

from carelens.llm.decontamination import MASKS, contaminated, without_leaks
from carelens.llm.passages import drop_seen_passages
from carelens.llm.privacy import find_disclosures, personal_spans, sanitise
from carelens.llm.quality import clean_lines, judge_documents
from carelens.llm.similarity import one_per_group, similar_documents
from carelens.llm import similarity
from carelens.llm.substrings import drop_repeated_strings
from tests.llm.made_up import documents, empty

WORD = re.compile("[^\x20\x09-\x0D]+")


def same(got, want):
    assert Counter(map(tuple, got)) == Counter(want)


def test_unseen_passages(spark):
    rows, docs = documents(spark)
    first, want = {}, []
    for i, t in rows:
        w = WORD.findall(t or "")
        for k in range(len(w) - 12):
            key = tuple(w[k:k + 13])
            first[key] = min(first.get(key, 1 << 63), 1 << 62 if i is None else i)
    for i, t in rows:
        w, gone = WORD.findall(t or ""), set()
        for k in range(len(w) - 12):
            if first[tuple(w[k:k + 13])] < (1 << 62 if i is None else i):
                gone |= set(range(k, k + 13))
        left = " ".join(x for k, x in enumerate(w) if k not in gone)
        want.append((i, len(w), len(gone), hashlib.sha256(left.encode()).hexdigest()))
    assert sum(r[2] for r in want) > 300
    for group in (50_000, 1):
        same(drop_seen_passages(docs, group=group).drop("kept_text").collect(), want)
    assert drop_seen_passages(empty(spark)).count() == 0


def test_repeated_strings(spark):
    rows, docs = documents(spark)
    data = [(i, (t or "").encode()) for i, t in rows]
    seen = Counter(b[k:k + 400] for _, b in data for k in range(len(b) - 399))
    want = []
    for i, b in data:
        gone = bytearray(len(b))
        for k in range(len(b) - 399):
            if seen[b[k:k + 400]] > 1:
                gone[k:k + 400] = b"\1" * 400
        left = bytes(c for c, g in zip(b, gone) if not g)
        want.append((i, len(b), sum(gone), len(re.findall(b"\1+", bytes(gone))), hashlib.sha256(left).hexdigest()))
    assert sum(r[2] for r in want) > 3000
    same(drop_repeated_strings(docs).drop("kept_bytes").collect(), want)
    assert drop_repeated_strings(empty(spark)).count() == 0


@pytest.mark.parametrize("block_sets", [1024, 2])
def test_similar_documents(spark, monkeypatch, block_sets):
    monkeypatch.setattr(similarity, "BLOCK_SETS", block_sets)
    rows, docs = documents(spark)
    sets = []
    for _, t in rows:
        w = [re.sub("[A-Z]", lambda m: m[0].lower(), x) for x in WORD.findall(t or "")]
        sets.append({tuple(w[k:k + 4]) for k in range(max(1, len(w) - 3))} if w else set())
    group = list(range(len(rows)))
    for a in range(len(rows)):
        for b in range(a):
            both = len(sets[a] & sets[b])
            if both and 100 * both >= 85 * len(sets[a] | sets[b]) and group[a] != group[b]:
                group = [group[b] if g == group[a] else g for g in group]
    names = defaultdict(list)
    for g, (i, _) in zip(group, rows):
        names[g] += [i] * (i is not None)
    want = [(i, len(s), min(names[g], default=None)) for (i, _), s, g in zip(rows, sets, group)]
    same(similar_documents(docs, words=4, percent=85).collect(), want)


def test_very_long_near_copies_are_linked(spark):
    words = [f"w{k}" for k in range(110_000)]
    changed = [f"x{k}" if k % 400 == 0 else w for k, w in enumerate(words)]
    docs = spark.createDataFrame([(1, " ".join(words)), (2, " ".join(changed)), (3, " ".join(words[:50_000]))], "doc_id long, text string")
    got = {r.doc_id: r.component_id for r in similar_documents(docs, words=4, percent=85).collect()}
    assert got == {1: 1, 2: 1, 3: 3}


@pytest.mark.parametrize("range_grams", [1 << 20, 300])
def test_blocks_link_what_is_similar(monkeypatch, range_grams):
    monkeypatch.setattr(similarity, "RANGE_GRAMS", range_grams)
    rng, sets = np.random.default_rng(3), []
    for size in (5, 60, 700, 80_000):
        for _ in range(20):
            base = rng.integers(0, 1 << 64, size, dtype=np.uint64, endpoint=False)
            changed = base.copy()
            changed[: size // 12] += np.uint64(1)
            sets += [np.unique(base), np.unique(changed), np.unique(base[size // 2 :])]
    if range_grams < 1000:
        sets = sets[:180]
    ids, sizes = np.arange(len(sets)), np.array([len(s) for s in sets])
    want = [(a, a + 1) for a in range(0, len(sets), 3)]
    assert similarity._block_links(sets, ids, 80) == want
    spreads = np.stack([np.frombuffer(similarity._spread(s), np.uint8) for s in sets])
    group = {}
    for a, b in similarity._possible_links(ids, sizes, spreads, 80):
        group[b] = group.setdefault(a, a)
    assert all(group[a] == group[b] for a, b in want)


def test_comparing_a_block_takes_little_more_memory_than_its_sets():
    rng = np.random.default_rng(4)
    sets = [np.unique(rng.integers(0, 1 << 64, 30_000, dtype=np.uint64, endpoint=False)) for _ in range(60)]
    packed = pa.chunked_array([pa.array([s.tobytes() for s in sets + sets[:2]], pa.binary())])
    tracemalloc.start()
    found = similarity._stored_sets(packed)
    links = similarity._block_links(found, np.arange(len(found)), 80)
    most = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert links == [(0, 60), (1, 61)]
    assert most < 2 * packed.nbytes


def test_one_document_per_group_stays(spark):
    _, docs = documents(spark)
    left = one_per_group(docs, words=4, percent=85)
    assert left.columns == docs.columns
    groups = {r.doc_id: r.component_id for r in similar_documents(docs, 4, 85).collect()}
    ids = [r.doc_id for r in left.collect()]
    assert sorted(i for i in ids if i is not None) == sorted({c for i, c in groups.items() if i is not None})
    assert one_per_group(empty(spark)).count() == 0


def test_leaks_tolerate_replaced_words(spark):
    item = " ".join(f"word{k}x" for k in range(30))
    changed = item.replace("word7x", "other").replace("word15x", "other").replace("word23x", "other")
    rows = [(1, f"before {item} after"), (2, f"Some text. {changed.upper()}!"), (3, "nothing of it " * 9), (4, None), (5, ""),
            (None, item), (1, f"before {item} after"), (6, " ".join(item.split()[8:24])), (7, " ".join(item.split()[:8]))]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    bench = spark.createDataFrame([(10, item), (11, None), (12, "too short"), (13, "quite another text " * 5)], "item_id long, text string")
    found = {(r.doc_id, r.item_id) for r in contaminated(docs, bench).collect()}
    assert found == {(1, 10), (2, 10), (None, 10), (6, 10)}
    assert sorted(r.doc_id for r in without_leaks(docs, bench).collect()) == [3, 4, 5, 7]
    assert contaminated(docs.limit(0), bench).count() == contaminated(docs, bench.limit(0)).count() == 0


def test_every_accepted_overlap_has_a_seed():
    for length, replaced in [(13, 3), (12, 2), (11, 2)]:
        for gone in combinations(range(length), replaced):
            assert any(all(at + k not in gone for k, mark in enumerate(mask) if mark == "1")
                       for mask in MASKS for at in range(length - len(mask) + 1))


def test_leaks_against_brute_force(spark):
    rng = random.Random(8)
    words = [f"w{k}" for k in range(60)]
    items = [[rng.choice(words) for _ in range(n)] for n in (6, 7, 9, 11, 12, 13, 15, 20, 40)]
    texts = []
    for k in range(150):
        item, copy = items[k % len(items)], None
        copy = [rng.choice(words) if rng.random() < k % 5 * 0.07 else w for w in item]
        texts.append([rng.choice(words) for _ in range(rng.randint(0, 30))] + copy + [rng.choice(words) for _ in range(rng.randint(0, 30))])

    def overlap(item, text):
        stretch = min(13, len(item))
        return any(10 * stretch <= 13 * sum(item[i + k] == text[j + k] for k in range(stretch))
                   for i in range(len(item) - stretch + 1) for j in range(len(text) - stretch + 1))

    docs = spark.createDataFrame([(i, " ".join(t)) for i, t in enumerate(texts)], "doc_id long, text string")
    bench = spark.createDataFrame([(i, " ".join(t)) for i, t in enumerate(items)], "item_id long, text string")
    found = {(r.doc_id, r.item_id) for r in contaminated(docs, bench).collect()}
    want = {(d, i) for d, t in enumerate(texts) for i, item in enumerate(items) if overlap(item, t)}
    assert found <= want and len(want) > 80
    assert {(d, i) for d, i in want if len(items[i]) > 10} <= found
    whole = {(d, i) for d, t in enumerate(texts) for i, item in enumerate(items) if " ".join(item) in " ".join(t)}
    assert whole <= found


def test_quality_measures_and_verdict(spark):
    rows, docs = documents(spark)
    got = judge_documents(docs)
    assert "lang" in got.columns and "kept" in got.columns
    want = []
    for i, t in rows:
        w, seen, dup, cover = WORD.findall(t or ""), set(), 0, set()
        runs = Counter(tuple(w[k:k + 8]) for k in range(len(w) - 7))
        for k in range(len(w) - 7):
            if runs[tuple(w[k:k + 8])] > 1:
                cover |= set(range(k, k + 8))
        for line in (t or "").split("\n"):
            if WORD.search(line):
                dup += line in seen
                seen.add(line)
        want.append((i, len(w), sum(map(len, w)), dup, len(cover), len(w) < 20 or 100 * len(cover) > 30 * len(w)))
    same(got.select("doc_id", "n_words", "word_chars", "n_dup_lines", "n_repeat_words", "base_failed").collect(), want)
    assert judge_documents(empty(spark)).count() == 0


def test_lines_of_other_spaces_hold_a_word():
    assert clean_lines("\u00a0\n\u00a0\n \t\n \t")[2] == 1


def test_lines_are_judged_first():
    good = "This line is a sentence that ends well."
    text = "\n".join([good, "Home | News | Contact | More", good, "Accept all cookies to go on.", "no end to this line"])
    assert clean_lines(text) == (good, 8, 1)


def test_long_lines_are_judged_in_stretches():
    rng = random.Random(3)
    prose = " ".join(f"word{rng.randrange(400)}" for _ in range(5000)) + "."
    assert clean_lines(prose) == (prose, 5000, 0)
    assert clean_lines("again and again " * 400 + "and again.") == ("", 0, 0)


def test_personal_spans():  # addresses and numbers are made up
    text = "a@b@c.example 10.0.0.256 10.2.3.4 4111 1111 1111 1111 4111 1111 1111 1112 +49 (30) 1234567"
    spans = [(k, text[s:e]) for k, s, e in personal_spans(text)]
    assert ("email", "b@c.example") in spans and ("ip", "10.2.3.4") in spans and ("phone", "+49 (30) 1234567") in spans
    begin = time.perf_counter()
    assert personal_spans("1" * 1_000_000 + ".2.3") == [] and time.perf_counter() - begin < 1
    assert personal_spans("x" * 200_000 + "@") == [] and personal_spans("é a.b@c.de")[0] == ("email", 2, 10)


def test_terms_that_disclose_an_entity(spark):  # names and addresses are made up
    rows = [(k, f"{w} wrote to Zanzibor mary@mail.example about the {w} the") for k, w in enumerate(["one", "two", "three", "four"])]
    rows += [(9, "the about to wrote " * 20), (10, None), (11, ""), (None, "mail x@y.example"), (0, rows[0][1])]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    found = {r.doc_id: r for r in find_disclosures(docs).collect()}
    assert found[1].spans == "email:22:39,term:13:21" and found[9].spans == "" and found[None].n_email == 1
    masked = {r.doc_id: r.text for r in sanitise(docs).collect()}
    assert masked[1] == "two wrote to [term] [email] about the two the" and masked[10] is None
    assert sanitise(docs).count() == len(rows) and find_disclosures(docs.limit(0)).count() == 0


def test_telling_terms_are_marked_wherever_they_stand(spark):  # names and addresses are made up
    filler = "some more words about nothing at all " * 5
    rows = [(k, f"{k} Zanzibor, {filler}mary@mail.example") for k in range(4)]
    rows += [(8, "é Nobody but zanzibor."), (9, filler * 9)]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    masked = {r.doc_id: r.text for r in sanitise(docs).collect()}
    assert masked == {**{k: f"{k} [term], {filler}[email]" for k in range(4)}, 8: "é Nobody but [term].", 9: filler * 9}

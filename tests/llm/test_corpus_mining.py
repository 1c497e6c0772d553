"""Phrases, ranked search and toxicity against brute-force versions and planted cases."""

import math
import random
import re
from collections import Counter

import numpy as np
import pytest

from carelens.llm import collocations as phrases
from carelens.llm import lexical, toxicity
from carelens.llm.trie import DoubleArrayTrie
from tests.llm.made_up import documents, empty


def folded(text):
    return "".join(chr(ord(c) + 32) if "A" <= c <= "Z" else c for c in text or "")


def brute_collocations(rows, longest, least, absorbed):
    count, total = {}, Counter()
    for lang, text in rows:
        for piece in re.split("[.,;:!?\n-\r]", folded(text)):
            words = re.findall("[^ \t]+", piece)
            total[lang or "und"] += len(words)
            for size in range(1, longest + 1):
                for i in range(len(words) - size + 1):
                    key = (lang or "und", tuple(words[i:i + size]))
                    count[key] = count.get(key, 0) + 1
    frequent = {k: a for k, a in count.items() if a >= least and len(k[1]) > 1}
    longer = {}
    for (lang, run), a in frequent.items():
        for size in range(2, len(run)):
            for i in range(len(run) - size + 1):
                key = (lang, run[i:i + size])
                longer[key] = max(longer.get(key, 0), a)
    out = []
    for (lang, run), a in frequent.items():
        if (lang, run) in longer and 100 * longer[lang, run] >= absorbed * a:
            continue
        cuts = []
        for k in range(1, len(run)):
            left, right = count[lang, run[:k]], count[lang, run[k:]]
            cuts.append((1000 * a * total[lang] // (left * right), k, left, right))
        score, _, left, right = min(cuts)
        out.append((lang, " ".join(run), a, left, right, total[lang], score))
    return Counter(out)


@pytest.mark.parametrize("size,buckets", [(phrases.MOST_RUNS, phrases.BUCKETS), (20, 16)])
def test_collocations(spark, monkeypatch, size, buckets):
    """Also with so few phrases to a trie that every length takes several, and buckets that all fill up."""
    monkeypatch.setattr(phrases, "MOST_RUNS", size)
    rng = random.Random(3)
    texts = ["", None, " . ", "New York, new  york!\tNEW YORK é É", "a a a a a. a a\na a"] * 2
    texts += [" ".join(rng.choice(["new", "York", "the", "Of,", "a", "b", "É", "c.", "far\x0baway"]) for _ in range(rng.randint(1, 400)))
              for _ in range(25)] + ["of the people " * 50_000]
    rows = [(rng.choice(["en", "de", None]), t) for t in texts]
    docs = spark.createDataFrame([(lang, t, 1, "x", 2) for lang, t in rows], "lang string, text string, n int, word string, run int")
    for least, absorbed in [(5, 100), (3, 80)] if size > 20 else [(25, 100)]:
        got = phrases.collocations(docs.repartition(3), longest=4, least=least, absorbed_percent=absorbed, buckets=buckets)
        want = brute_collocations(rows, 4, least, absorbed)
        assert len(want) > 20
        assert Counter(map(tuple, got.collect())) == want
    if size > 20:
        assert phrases.collocations(empty(spark)).count() == 0
        assert phrases.collocations(docs, least=10**9).count() == 0


def test_trie_finds_every_run():
    rng = np.random.default_rng(1)
    for n_words, n, length in [(5, 20, 1), (300, 5000, 2), (3000, 20_000, 3)]:
        runs = np.unique(np.minimum(rng.zipf(1.3, (n, length)), n_words) - 1, axis=0).astype(np.int32)
        rng.shuffle(runs)
        trie = DoubleArrayTrie(runs, n_words)
        ids = (np.minimum(rng.zipf(1.3, 5000), n_words) - 1).astype(np.int32)
        at, node = trie.walk(ids, np.arange(len(ids)))
        known = {tuple(r): end for r, end in zip(runs.tolist(), trie.ends.tolist())}
        want = [(i, known[run]) for i in range(len(ids) - length + 1) if (run := tuple(ids[i:i + length].tolist())) in known]
        assert len(set(known.values())) == len(runs)
        assert list(zip(at.tolist(), node.tolist())) == want


TERM = re.compile("[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")


def brute_search(rows, queries, most):
    docs = [(i, Counter(TERM.findall(folded(t)))) for i, t in rows]
    n_docs = sum(1 for _, c in docs if c)
    n_terms = sum(sum(c.values()) for _, c in docs)
    held = Counter(t for _, c in docs for t in c)
    out = []
    for item, text in queries:
        scores = []
        for i, c in docs:
            m = 50 + 50 * sum(c.values()) * n_docs // n_terms
            score = sum(math.floor(1000 * math.log((2 * n_docs + 2) / (2 * held[t] + 1))) * (10**9 * c[t] // (1000 * c[t] + 20 * m))
                        for t in set(TERM.findall(folded(text))) if t in c)
            if score > 0:
                scores.append((-score, i is not None, i, score))
        out += [(item, rank, i, score) for rank, (_, _, i, score) in enumerate(sorted(scores, key=lambda s: s[:2] + (s[2] or 0,))[:most], 1)]
    return Counter(out)


@pytest.mark.parametrize("block", [lexical.QUERY_BLOCK, 3])
def test_ranked_documents(spark, monkeypatch, block):
    monkeypatch.setattr(lexical, "QUERY_BLOCK", block)
    rows, docs = documents(spark)
    texts = [t for _, t in rows if t]
    rng = random.Random(2)
    queries = [(k, " ".join(rng.sample(rng.choice(texts).split() or ["x"], 1) * 2 + rng.choice(texts).split()[:20])) for k in range(12)]
    queries += [(None, "One TWO"), (50, None), (51, "nowhere"), (52, ""), (3, "again, b and a")]
    asked = spark.createDataFrame([(i, t, 1) for i, t in queries], "item_id long, text string, rank int")
    for most in (3, 10, 1000):
        assert Counter(map(tuple, lexical.ranked_documents(docs, asked, most).collect())) == brute_search(rows, queries, most)
    assert lexical.ranked_documents(docs, asked.where("false")).count() == 0
    assert lexical.ranked_documents(empty(spark), asked).count() == 0


def test_toxicity_finds_held_out_texts(spark):
    """Insults made up for the test; a document is toxic when it holds some of them."""
    rng = random.Random(4)
    plain = ["".join(rng.choice("abcdefg") for _ in range(rng.randint(2, 5))) for _ in range(300)]
    bad = ["grobnik", "Flümpel", "zonkhead", "drivelmonger"]
    rows, labels = [], []
    for i in range(1500):
        words, toxic = [rng.choice(plain) for _ in range(rng.randint(5, 120))], i % 6 == 0
        for _ in range(3 * toxic):
            words.insert(rng.randrange(len(words)), rng.choice(bad))
        rows.append((i, " ".join(words), "x", 0.5))
        labels.append((i, int(toxic), "y"))
    rows += [(1500, "clean " * 200_000, "x", 0.5), (1501, None, "x", 0.5), (1502, "", "x", 0.5), (None, "zonkhead", "x", 0.5), rows[0]]
    docs = spark.createDataFrame(rows, "doc_id long, text string, label string, score double")
    marks = spark.createDataFrame(labels + [(7, None, "y"), (None, 1, "y")], "doc_id long, toxic int, text string")
    weights = toxicity.fit_toxicity(docs, marks.where(~toxicity.held_out(marks["doc_id"]) | marks["doc_id"].isNull()))
    assert 0 < weights.count() < 200
    got = toxicity.score_toxicity(docs, weights).collect()
    assert len(got) == len(rows) and all(0 <= r["score"] <= 1 for r in got)
    score = {r["doc_id"]: r["score"] for r in got}
    assert score[1501] == score[1502] < 0.5 and score[1500] < 0.5 and score[None] > score[1501]
    unseen = {r[0] for r in docs.where(toxicity.held_out(docs["doc_id"])).select("doc_id").collect()}
    assert 300 < len(unseen) < 700
    right = [(score[i] >= 0.7) == (i % 6 == 0) for i in unseen if i < 1500]
    assert sum(right) > 0.97 * len(right)


def test_toxicity_without_labels_or_documents(spark):
    _, docs = documents(spark)
    none = spark.createDataFrame([], "doc_id long, toxic int")
    weights = toxicity.fit_toxicity(docs, none)
    assert weights.count() == 0
    assert {r["score"] for r in toxicity.score_toxicity(docs, weights).collect()} == {0.5}
    assert toxicity.score_toxicity(empty(spark), weights).count() == 0


def test_examples_are_bounded(spark):
    docs = spark.range(4000).selectExpr("id as doc_id", "concat('w', id % 7, ' bad') as text")
    labels = spark.range(4000).selectExpr("id as doc_id", "int(id % 2) as toxic")
    few = toxicity.fit_toxicity(docs, labels, most_examples=200).toPandas()
    again = toxicity.fit_toxicity(docs.repartition(5), labels, most_examples=200).toPandas()
    assert few.equals(again)

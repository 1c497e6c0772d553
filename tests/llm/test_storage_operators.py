"""Token store, packing, shards and archives as exact round trips on small made-up corpora."""

import hashlib
import zlib
from collections import Counter, defaultdict

import numpy as np
from tokenizers import Tokenizer

from carelens.llm.archives import read_archives, write_archives
from carelens.llm.packing import Mixture, pack
from carelens.llm.sharding import interleave, read_shards, write_shards
from carelens.llm.storage import new_folder
from carelens.llm.tokens import read_token_store, vocabulary_path, write_token_store
from tests.llm.made_up import documents, empty


def encoded(rows):
    tokenizer = Tokenizer.from_file(vocabulary_path())
    return [(i, tokenizer.encode(t or "", add_special_tokens=False).ids + [1]) for i, t in rows]


def test_token_store_round_trip(spark):
    rows, docs = documents(spark)
    path = new_folder(spark, "test")
    write_token_store(docs, path, vocabulary_path())
    got = sorted(read_token_store(spark, path).collect(), key=lambda r: r.start)
    assert Counter((r.doc_id, tuple(r.tokens)) for r in got) == Counter((i, tuple(t)) for i, t in encoded(rows))
    ids = [-1 if r.doc_id is None else r.doc_id for r in got]
    assert ids == sorted(ids)
    assert [r.start for r in got] == [0, *np.cumsum([r.n_tokens for r in got])[:-1].tolist()]


def test_packed_sequences_hold_every_token_once_and_the_mixture(spark):
    rows, docs = documents(spark)
    pieces = pack(docs, vocabulary_path(), window=64).collect()
    places = sorted((r.sequence_id, r.offset, r.length) for r in pieces)
    assert [s * 64 + o for s, o, _ in places] == [0, *np.cumsum([n for *_, n in places])[:-1].tolist()]
    assert all(o + n <= 64 for _, o, n in places)
    assert all(zlib.crc32(np.array(r.ids, "<u4").tobytes()) == r.ids_crc32 for r in pieces)
    assert Counter(t for r in pieces for t in r.ids) == Counter(t for _, ids in encoded(rows) for t in ids)
    assert pack(empty(spark), vocabulary_path()).count() == 0


def test_every_stretch_of_sequences_holds_the_mixture(spark):
    rows, docs = documents(spark)
    docs = docs.where(f"doc_id <> {rows[5][0]}")
    source = {r.doc_id: r.source for r in docs.collect()}
    pieces = pack(docs, vocabulary_path(), window=64).collect()
    total, served = Counter(), Counter()
    for r in pieces:
        total[source[r.doc_id]] += r.length
        if r.sequence_id < 50:
            served[source[r.doc_id]] += r.length
    assert all(abs(served[s] / 3200 - total[s] / sum(total.values())) < 0.03 for s in total)


def test_every_window_holds_every_source(spark):
    rows = [(k, f"text number {k} " * 40, f"s{k % 20}") for k in range(200)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string").repartition(3)
    for mixture in (None, {f"s{k}": 1 + k % 2 for k in range(20)}):
        windows = defaultdict(Counter)
        for r in pack(docs, vocabulary_path(), window=600, mixture=mixture).collect():
            windows[r.sequence_id][r.doc_id % 20] += r.length
        for w in range(len(windows) // 2):
            assert all(abs(windows[w][k] - (30 if mixture is None else 20 * (1 + k % 2))) <= 2 for k in range(20))


def test_many_sources_keep_their_targets():
    totals = np.full(3000, 50)
    shares = np.where(np.arange(3000) % 2, 200, 400)
    served, _ = Mixture(totals, shares, 9000).before(np.full(3000, 5), np.arange(3000))
    assert served.sum() == 45_000 and set(served[::2]) <= {19, 20, 21} and set(served[1::2]) <= {9, 10, 11}


def test_shards_match_in_rows_and_mixture(spark):
    _, docs = documents(spark)
    rows = interleave(docs, shards=4).collect()
    slots, mixture = defaultdict(list), defaultdict(Counter)
    for r in rows:
        slots[r.shard].append(r.slot)
        mixture[r.source][r.shard] += 1
    sizes = [len(s) for s in slots.values()]
    assert len(rows) == docs.count() and len(slots) == 4 and max(sizes) - min(sizes) <= 1
    assert all(sorted(s) == list(range(len(s))) for s in slots.values())
    assert all(max(c.values()) - min(c[k] for k in range(4)) <= 2 for c in mixture.values())
    assert interleave(empty(spark)).count() == 0


def test_written_shards_hold_the_documents_in_slot_order(spark):
    _, docs = documents(spark)
    path = new_folder(spark, "test")
    write_shards(docs, path, shards=4)
    got = read_shards(spark, path, docs.schema)
    assert Counter(map(tuple, got.select(docs.columns).collect())) == Counter(map(tuple, docs.collect()))
    dealt = interleave(docs, shards=4).select("doc_id", "shard", "slot")
    assert Counter(map(tuple, got.select(dealt.columns).collect())) == Counter(map(tuple, dealt.collect()))
    for shard in range(4):
        files = sorted(r[0] for r in got.where(f"shard = {shard}").select("_metadata.file_path").distinct().collect())
        slots = [r.slot for f in files for r in spark.read.parquet(f).coalesce(1).collect()]
        assert slots == list(range(len(slots))) and slots


def test_archives_round_trip(spark):
    long = "<p>é\r\n\r\nWARC/1.1\r\n</p>" * 300
    pages = [(5, "u", long), (3, "u v", long), (9, None, long), (1, "u", "short"), (2, "u", "short"), (4, "u", None), (6, "u", ""),
             (None, "u", long), (3, "u v", long), (7, "u", "y" * 100), (8, "u", "y" * 100)]
    path = new_folder(spark, "test")
    write_archives(spark.createDataFrame(pages, "page_id long, url string, html string"), path, chunk_bytes=997)
    want = []
    for i, _, html in pages:
        data = (html or "").encode()
        first = {long: 3, "y" * 100: 7}.get(html)
        revisit = first is not None and i is not None and i > first
        want.append((i, len(data), hashlib.sha256(data).hexdigest(), "revisit" if revisit else "response", first if revisit else None))
    assert Counter(map(tuple, read_archives(spark, path).collect())) == Counter(want)
    path = new_folder(spark, "test")
    write_archives(spark.createDataFrame([], "page_id long, url string, html string"), path)
    assert read_archives(spark, path).count() == 0

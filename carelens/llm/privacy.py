"""Find personal data, and the terms that give it away, in whole texts."""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from carelens.llm.hashing import text_buffer, text_slices, words_of
from carelens.llm.storage import kept
from carelens.sources.tables import read_table

KINDS = ("email", "ip", "card", "phone")
LOCAL_CHARS = "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-"
DOMAIN = re.compile(r"@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+")
IP = re.compile(r"(?<![0-9])[0-9]++(\.[0-9]++)(\.[0-9]++)(\.[0-9]++)")  # a run of digits is read once, however long
CARD = re.compile(r"[0-9]([\x20-]?[0-9])+")
PHONE = re.compile(r"\+[0-9][\x20().0-9-]+[0-9]")
PERSONAL = re.compile("[@0-9]")

PUNCTUATION = np.isin(np.arange(256), np.frombuffer(b".,;:!?\"'()[]|", np.uint8))

UNSEEN_USES = 2
BITS_LEFT = 1.0
FILTER_BITS = 20

FOUND = ("doc_id long, text_id long, n_email long, n_ip long, n_card long, n_phone long, base_sha256 string, "
         "base string, entities array<long>")

Span = tuple[str, int, int]


def _digits(text: str) -> str:
    return re.sub("[^0-9]", "", text)


def _luhn(number: str) -> bool:
    doubled = sum(sum(divmod(2 * int(d), 10)) for d in number[-2::-2])
    return (doubled + sum(map(int, number[-1::-2]))) % 10 == 0


def _emails(text: str) -> Iterator[Span]:
    """Goes from one @ to the next, so a long word without one costs nothing."""
    last, at = 0, text.find("@")
    while at >= 0:
        before = text[last:at]
        start = last + len(before.rstrip(LOCAL_CHARS))
        found = DOMAIN.match(text, at) if start < at else None
        if found:
            last = found.end()
            yield "email", start, last
        at = text.find("@", max(last, at + 1))


def personal_spans(text: str) -> list[Span]:
    """E-mail addresses, IP addresses, payment cards and phone numbers, by kind and place."""
    if not PERSONAL.search(text):
        return []
    spans = list(_emails(text))
    spans += [("ip", *m.span()) for m in IP.finditer(text) if all(len(p.lstrip("0")) <= 3 and int(p.lstrip("0") or 0) <= 255 for p in m[0].split("."))]
    spans += [("card", *m.span()) for m in CARD.finditer(text) if 13 <= len(d := _digits(m[0])) <= 19 and _luhn(d)]
    return spans + [("phone", *m.span()) for m in PHONE.finditer(text) if 9 <= len(_digits(m[0])) <= 15]


def _hash(text: str) -> int:
    return int.from_bytes(hashlib.blake2b(text.encode("utf-8", "replace"), digest_size=8).digest(), "little", signed=True)


def _entities(text: str, spans: list[Span]) -> list[int]:
    return list({_hash(text[start:end].lower()) for _, start, end in spans})


def _found(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in text_slices(batches, "text"):
        counts, base, entities = [], [], []
        for text in batch.column("text").to_pylist():
            spans = personal_spans(text or "")
            counts.append([sum(s[0] == k for s in spans) for k in KINDS])
            base.append(",".join(f"{k}:{s}:{e}" for k, s, e in spans))
            entities.append(_entities(text, spans) if spans else [])
        yield pa.RecordBatch.from_arrays(
            [batch.column("doc_id"), batch.column("text_id"), *(pa.array([c[i] for c in counts], pa.int64()) for i in range(4)),
             pa.array([hashlib.sha256(b.encode()).hexdigest() for b in base]), pa.array(base), pa.array(entities, pa.list_(pa.int64()))],
            names=[c.split()[0] for c in FOUND.split(", ")])


def _blanked(text: str) -> str:
    """``text`` with spaces, byte for byte, in place of personal data."""
    parts, last = [], 0
    for start, end in sorted((s, e) for _, s, e in personal_spans(text)):
        if end > last:
            parts += [text[last:start], " " * (end - max(start, last))]
            last = end
    return "".join(parts) + text[last:]


def _terms(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Text number, hash, start and end in code points of every word outside personal data."""
    data, bounds = text_buffer(pa.array([_blanked(t or "") for t in texts.to_pylist()], pa.large_string()))
    plain = np.where(PUNCTUATION[data], 32, data).astype(np.uint8)
    words = words_of(pa.LargeStringArray.from_buffers(len(texts), pa.py_buffer(bounds), pa.py_buffer(plain)), fold_case=True)
    points = np.concatenate([[0], np.cumsum((data & 0xC0) != 0x80)])
    text_of = np.repeat(np.arange(len(texts)), np.diff(words.first))
    before = points[bounds[text_of]]
    return text_of, words.hash, points[words.start] - before, points[words.end] - before


def _filter(table: DataFrame, column: str) -> np.ndarray:
    """2^20 marks by the low bits of ``column``: what has none there is not in the table."""
    size = 1 << FILTER_BITS
    marks = np.zeros(size, bool)
    marks[[r[0] for r in table.select(F.col(column).bitwiseAND(size - 1).cast("int")).distinct().collect()]] = True
    return marks


def _passes(marks: np.ndarray, hashes: np.ndarray) -> np.ndarray:
    return marks[(hashes & np.uint64(len(marks) - 1)).astype(np.int64)]


def _tells(together: str, elsewhere: Column) -> Column:
    """Whether a term leaves at most ``BITS_LEFT`` bits of doubt about an entity."""
    return F.col(together) * 2 ** BITS_LEFT >= F.col(together) + elsewhere + UNSEEN_USES


def _telling_terms(docs: DataFrame, found: DataFrame) -> DataFrame:
    """Hashes of the terms that disclose some entity; see ``find_disclosures``."""
    held = found.select("text_id", F.explode("entities").alias("entity")).distinct()
    # Entities of the same texts have the same terms, so one of them stands for all.
    shared = (held.groupBy("entity").agg(F.count("*").alias("n"), F.expr("bit_xor(text_id)").alias("x"),
                                         F.expr("bit_xor(xxhash64(text_id))").alias("y"))
              .where(_tells("n", F.lit(0))).groupBy("n", "x", "y").agg(F.min("entity").alias("entity")))
    held = kept(held.join(shared.select("entity"), "entity"), "entities")
    entity_marks = _filter(held, "entity")

    def beside(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_slices(batches, "text"):
            own = [_entities(t, personal_spans(t)) if t else [] for t in batch.column("text").to_pylist()]
            batch = batch.filter(pa.array([bool(_passes(entity_marks, np.array(e, np.int64).view(np.uint64)).any()) for e in own]))
            text_of, terms, _, _ = _terms(batch.column("text"))
            ids = batch.column("text_id").to_numpy()[text_of]
            yield pa.RecordBatch.from_arrays([pa.array(ids), pa.array(terms.view(np.int64))], names=["text_id", "term"])

    uses = docs.select("text_id", "text").mapInArrow(beside, "text_id long, term long").groupBy("text_id", "term").agg(F.count("*").alias("n"))
    pairs = uses.join(held, "text_id").groupBy("entity", "term").agg(F.count("*").alias("together"), F.sum("n").alias("uses"))
    pairs = kept(pairs.where(_tells("together", F.lit(0))), "pairs")
    term_marks = _filter(pairs, "term")

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_slices(batches, "text"):
            terms = _terms(batch.column("text"))[1]
            values, n = np.unique(terms[_passes(term_marks, terms)], return_counts=True)
            yield pa.RecordBatch.from_arrays([pa.array(values.view(np.int64)), pa.array(n)], names=["term", "n"])

    everywhere = docs.select("text").mapInArrow(count, "term long, n long").groupBy("term").agg(F.sum("n").alias("n"))
    return pairs.join(everywhere, "term").where(_tells("together", F.col("n") - F.col("uses"))).select("term").distinct()


def find_disclosures(docs: DataFrame) -> DataFrame:
    """Spans of personal data and of terms that disclose it, for every document.

    The entities are the e-mail and IP addresses, card and phone numbers found. For each entity
    and each word of the texts that hold it, corpus counts estimate the chance that a text with
    the word is about the entity: the different texts with both, over those, all uses of the word
    in texts without the entity, and ``UNSEEN_USES`` more, so that a word seen once proves
    nothing. A word that leaves at most ``BITS_LEFT`` bits of doubt, as -log2 of that chance,
    gives the entity away. It is marked with the kind ``term`` wherever it stands, also far from
    the entity and in texts without it.

    Returns doc_id, text_id (a hash of the text), a count per kind, base_sha256 and ``spans`` as
    kind:start:end in code points, joined by commas. A null text is empty. Repeated rows and
    rows without doc_id are each returned. Other columns are ignored.
    """
    docs = docs.select("doc_id", F.xxhash64("text").alias("text_id"), "text")
    row = F.xxhash64("doc_id", "text_id").alias("row")
    found = kept(docs.mapInArrow(_found, FOUND), "personal")
    telling = kept(_telling_terms(docs, found), "telling")
    marks = _filter(telling, "term")

    def places(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_slices(batches, "text"):
            text_of, terms, start, end = _terms(batch.column("text"))
            at = np.flatnonzero(_passes(marks, terms))
            columns = batch.column("row").to_numpy()[text_of[at]], terms[at].view(np.int64), start[at], end[at]
            yield pa.RecordBatch.from_arrays([pa.array(c) for c in columns], names=["row", "term", "start", "end"])

    terms = (docs.select(row, "text").mapInArrow(places, "row long, term long, start long, end long")
             .join(telling, "term", "left_semi").groupBy("row")
             .agg(F.sort_array(F.collect_set(F.struct("start", "end"))).alias("terms")))
    more = F.transform("terms", lambda t: F.concat_ws(":", F.lit("term"), t["start"], t["end"]))
    base = F.when(F.col("base") != "", F.col("base"))
    return (found.drop("entities").withColumn("row", row).join(terms, "row", "left")
            .withColumn("spans", F.concat_ws(",", base, more)).drop("row", "terms", "base"))


def _masked(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in text_slices(batches, "text"):
        out = []
        for text, spans in zip(batch.column("text").to_pylist(), batch.column("_spans").to_pylist()):
            parts, last = [], 0
            for start, end, kind in sorted((int(s), int(e), k) for k, s, e in (x.split(":") for x in (spans or "").split(",") if x)):
                if end > last:
                    parts += [text[last:max(start, last)], f"[{kind}]" if start >= last else ""]
                    last = end
            out.append(None if text is None else "".join(parts) + text[last:])
        yield batch.drop_columns(["_spans"]).set_column(batch.schema.get_field_index("text"), "text", pa.array(out, pa.string()))


def sanitise(docs: DataFrame) -> DataFrame:
    """``docs`` with personal data and disclosing terms replaced by their kind in brackets."""
    spans = (find_disclosures(docs).where("spans <> ''").groupBy("doc_id", "text_id").agg(F.first("spans").alias("_spans"))
             .select(F.col("doc_id").alias("_id"), F.col("text_id").alias("_text"), "_spans"))
    joined = docs.join(spans, F.col("doc_id").eqNullSafe(F.col("_id")) & (F.xxhash64("text") == F.col("_text")), "left")
    return joined.select(*docs.columns, "_spans").mapInArrow(_masked, docs.schema)


def personal_data(spark: SparkSession, root: str) -> DataFrame:
    """Personal data and disclosing terms found in every document."""
    return find_disclosures(read_table(spark, root, "documents")).drop("text_id")

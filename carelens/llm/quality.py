"""Line-first quality rules: clean each line, then reject documents that lose too much."""

from __future__ import annotations

import re
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from carelens.llm.hashing import mix, run_hashes, run_starts, text_slices, words_of
from carelens.sources.tables import read_table

SYMBOLS = "#*$%&|<>"
SPACES = " \t\n\v\f\r"
SENTENCE_END = tuple(".!?…:;\"'”’»)。！？")
BOILERPLATE = re.compile(
    r"all rights reserved|terms of (?:use|service)|privacy policy|cookie|javascript|licensed under|"
    r"lorem ipsum|click here|sign up|log in|subscribe", re.IGNORECASE)
REPEATED_RUN = 8
STRETCH_WORDS = 100
LEAST_WORDS = 20
MOST_REPEATED = 30
LEAST_LEFT = 60
SLICE = 1 << 19

MEASURES = ("n_words long, word_chars long, n_symbols long, n_dup_lines long, n_repeat_words long, "
            "base_failed boolean, kept boolean, n_words_left long")


def few_words(words: list[str]) -> bool:
    """Whether under 2 in 5 words differ in most stretches of ``STRETCH_WORDS``.

    The share of different words falls as any text grows, so a long line is not judged by its
    own. The last stretch reaches back to full length.
    """
    starts = [min(at, max(0, len(words) - STRETCH_WORDS)) for at in range(0, len(words), STRETCH_WORDS)]
    stretches = [words[at : at + STRETCH_WORDS] for at in starts]
    return 2 * sum(5 * len(set(s)) < 2 * len(s) for s in stretches) > len(stretches)


def line_fault(line: str, words: list[str], seen: bool) -> str | None:
    """The rule that a line with words breaks, or None.

    symbols: more than one mark of ``SYMBOLS`` per ten words, as in menus and debris.
    repeated: an earlier line of the document is equal, or ten words or more are few different ones.
    boilerplate: a short line with a stock phrase of sites and licences.
    punctuation: three words or more that no sentence end closes.
    """
    if 10 * sum(map(line.count, SYMBOLS)) > len(words):
        return "symbols"
    if seen or len(words) >= 10 and few_words(words):
        return "repeated"
    if len(words) <= 30 and BOILERPLATE.search(line):
        return "boilerplate"
    if len(words) >= 3 and not words[-1].endswith(SENTENCE_END):
        return "punctuation"
    return None


def clean_lines(text: str) -> tuple[str, int, int]:
    """The lines that break no rule, their number of words, and how many lines repeat others."""
    seen, left, n_left, repeats = set(), [], 0, 0
    for line in text.split("\n"):
        words = line.split()
        if not words and not line.strip(SPACES):
            left.append(line)
            continue
        known = line in seen
        repeats += known
        seen.add(line)
        if line_fault(line, words, known) is None:
            left.append(line)
            n_left += len(words)
    return "\n".join(left), n_left, repeats


def repeated_words(hashes: np.ndarray, first: np.ndarray, run: int = REPEATED_RUN) -> np.ndarray:
    """Per text, the words in ``run``-word windows that occur twice or more in that text."""
    starts = run_starts(first, run)
    text_of = np.repeat(np.arange(len(starts)), starts)
    at = np.arange(len(text_of)) - np.repeat(np.cumsum(starts) - starts, starts) + first[:-1][text_of]
    keys = mix(run_hashes(hashes, run)[at] + text_of.astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15))
    _, group, counts = np.unique(keys, return_inverse=True, return_counts=True)
    again = at[counts[group] > 1]
    edge = np.zeros(len(hashes) + 1, np.int64)
    np.add.at(edge, again, 1)
    np.add.at(edge, again + run, -1)
    covered = np.concatenate([[0], np.cumsum(np.cumsum(edge)[:-1] > 0)])
    return covered[first[1:]] - covered[first[:-1]]


def _judging(keys: list[str], with_text: bool) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    is_symbol = np.isin(np.arange(256), np.frombuffer(SYMBOLS.encode(), np.uint8))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_slices(batches, "text", SLICE):
            found = words_of(batch.column("text"))
            sizes = np.concatenate([[0], np.cumsum([len(t.as_buffer()) if t.is_valid else 0 for t in batch.column("text")])])
            n_words = np.diff(found.first)
            points = np.concatenate([[0], np.cumsum((found.data & 0xC0) != 0x80)])
            in_words = np.concatenate([[0], np.cumsum(points[found.end] - points[found.start])])
            symbols = np.concatenate([[0], np.cumsum(is_symbol[found.data])])
            repeats = repeated_words(found.hash, found.first)
            failed = (n_words < LEAST_WORDS) | (100 * repeats > MOST_REPEATED * n_words)
            cleaned = [clean_lines(t or "") for t in batch.column("text").to_pylist()]
            left = np.array([c[1] for c in cleaned])
            kept = ~failed & (100 * left >= LEAST_LEFT * n_words)
            columns = [*(batch.column(k) for k in keys), n_words, in_words[found.first[1:]] - in_words[found.first[:-1]],
                       symbols[sizes[1:]] - symbols[sizes[:-1]], np.array([c[2] for c in cleaned]), repeats, failed, kept, left]
            names = [*keys, *(m.split()[0] for m in MEASURES.split(", "))]
            if with_text:
                columns.append([c[0] for c in cleaned])
                names.append("cleaned")
            yield pa.RecordBatch.from_arrays([c if isinstance(c, pa.Array) else pa.array(c) for c in columns], names=names)

    return run


def judge_documents(docs: DataFrame, with_text: bool = True) -> DataFrame:
    """Clean every document by line and say whether it is kept.

    A document is rejected if it has under 20 words, if over 30 % of its words lie in 8-word runs
    that it repeats, or if the line rules leave under 60 % of its words. Returns the columns of
    ``docs`` but text, the measures in ``MEASURES`` and, if asked for, ``cleaned``, the text of
    the lines left. A null text has no words and is rejected. Rows are judged one by one, so
    repeated rows and null ids get equal answers. Columns that share a name with a measure are
    left out.
    """
    taken = {m.split()[0] for m in MEASURES.split(", ")} | {"cleaned", "text"}
    keys = [f for f in docs.schema.fields if f.name not in taken]
    schema = ", ".join([*(f"`{f.name}` {f.dataType.simpleString()}" for f in keys), MEASURES, *["cleaned string"] * with_text])
    names = [f.name for f in keys]
    return docs.select(*names, "text").mapInArrow(_judging(names, with_text), schema)


def line_quality(spark: SparkSession, root: str) -> DataFrame:
    """Measures and verdict of every document."""
    docs = read_table(spark, root, "documents").select("doc_id", "text")
    return judge_documents(docs, with_text=False)

"""Tell the language of a text by how few phrases of each language it takes.

A text is cut, from left to right, into the longest phrases that occur in a
language's sample text.  The language that needs the fewest phrases for each
letter wins.  Suffix automata of the samples find the phrases; many pieces of
text step through them at once.
"""

from __future__ import annotations

from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clearwell.llm.texts import remainder, sample_per_label
from clearwell.sources.tables import read_table

#: Letters of sample text for each language, and documents to take them from.
SAMPLE_LETTERS, SAMPLE_DOCUMENTS = 30_000, 100
#: Symbols told apart: the most frequent letters, one for a gap, one for all others.
SYMBOLS = 64
#: A phrase ends at the end of a piece of so many letters.
PIECE = 512
#: Texts are handled in groups of about so many letters.
GROUP = 2_000_000


def _points(text: str) -> np.ndarray:
    return np.frombuffer(text.lower().encode("utf-32-le", "replace"), np.uint32)


def _automaton(symbols: np.ndarray) -> np.ndarray:
    """Next state by (state, symbol); bit 31 marks where a new phrase begins.

    States are those of the suffix automaton, 0 the empty phrase.
    """
    step, link, length, last = [{}], [-1], [0], 0
    for c in symbols.tolist():
        new = len(step)
        step.append({}), link.append(0), length.append(length[last] + 1)
        at = last
        while at >= 0 and c not in step[at]:
            step[at][c] = new
            at = link[at]
        if at >= 0:
            to = step[at][c]
            if length[to] == length[at] + 1:
                link[new] = to
            else:
                copy = len(step)
                step.append(dict(step[to])), link.append(link[to]), length.append(length[at] + 1)
                while at >= 0 and step[at].get(c) == to:
                    step[at][c] = copy
                    at = link[at]
                link[to] = link[new] = copy
        last = new
    first = np.zeros(SYMBOLS, np.uint32)
    first[list(step[0])] = list(step[0].values())
    table = np.tile(first | np.uint32(1 << 31), (len(step), 1))
    rows = np.repeat(np.arange(len(step)), [len(s) for s in step])
    table[rows, [c for s in step for c in s]] = [to for s in step for to in s.values()]
    return table


@lru_cache(maxsize=2)
def build(samples: tuple[tuple[str, str], ...]) -> tuple[np.ndarray, list[np.ndarray]]:
    """The symbol of each code point, and an automaton for each language's sample."""
    letters = [c for c in "".join(text.lower() for _, text in samples) if c.isalpha() and ord(c) < 1 << 16]
    found, counts = np.unique([ord(c) for c in letters] or [97], return_counts=True)
    symbol = np.full(1 << 16, 1, np.uint8)  # another letter
    symbol[[i for i in range(1 << 16) if not chr(i).isalpha()]] = 0
    symbol[found[np.argsort(-counts, kind="stable")][: SYMBOLS - 2]] = np.arange(2, 2 + min(SYMBOLS - 2, len(found)))
    return symbol, [_automaton(_symbols(text, symbol)[:SAMPLE_LETTERS]) for _, text in samples]


def _symbols(text: str, symbol: np.ndarray) -> np.ndarray:
    """One symbol for each letter and for each gap between words."""
    s = symbol[np.minimum(_points(text), (1 << 16) - 1)]
    return s[(s > 0) | (np.append(s[1:], 0) > 0)]


def count_phrases(texts: list[str], symbol: np.ndarray, tables: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
    """Phrases by text and language, and the symbols of each text."""
    coded = [_symbols(t, symbol) for t in texts]
    sizes = np.array([len(s) for s in coded])
    pieces = -(-sizes // PIECE)
    owner = np.repeat(np.arange(len(texts)), pieces)
    if not len(owner):
        return np.zeros((len(texts), len(tables))), sizes
    starts = np.concatenate([[0], np.cumsum(sizes)])[owner] + PIECE * (np.arange(len(owner)) - np.repeat(np.cumsum(pieces) - pieces, pieces))
    ends = np.minimum(starts + PIECE, np.cumsum(sizes)[owner])
    order = np.argsort(starts - ends, kind="stable")  # the longest first, so that those at work stay together
    starts, lengths, owner = starts[order], (ends - starts)[order], owner[order]
    active = np.searchsorted(-lengths, -np.arange(PIECE), side="left")
    every = np.concatenate(coded)
    found = np.zeros((len(texts), len(tables)))
    for language, table in enumerate(tables):
        state, phrases, flat = np.zeros(len(starts), np.uint32), np.ones(len(starts), np.uint32), table.ravel()
        for k in range(PIECE):
            n = active[k]
            if not n:
                break
            to = flat[state[:n] * np.uint32(SYMBOLS) + every[starts[:n] + k]]
            phrases[:n] += to >> np.uint32(31)
            state[:n] = to & np.uint32(0x7FFFFFFF)
        found[:, language] = np.bincount(owner, phrases, len(texts))
    return found, sizes


def predict(texts: list[str | None], samples: tuple[tuple[str, str], ...]) -> list[tuple[str, float]]:
    """(language, score) of each text; ``und`` and 0 for one without a letter."""
    symbol, tables = build(samples)
    out: list[tuple[str, float]] = []
    start = 0
    while start < len(texts):
        end, letters = start, 0
        while end < len(texts) and (end == start or letters + len(texts[end] or "") <= GROUP):
            letters += len(texts[end] or "")
            end += 1
        group = [t or "" for t in texts[start:end]]
        phrases, sizes = count_phrases(group, symbol, tables)
        for text, row, size in zip(group, phrases, sizes):
            if not samples or not size or not any(map(str.isalpha, text)):
                out.append(("und", 0.0))
                continue
            best, *rest = np.sort(row)
            out.append((samples[int(row.argmin())][0], float(1 - best / rest[0]) if rest else 1.0))
        start = end
    return out


def identify_languages(documents: DataFrame, labelled: DataFrame) -> DataFrame:
    """(doc_id, lang_pred, score) for each document.

    ``labelled`` has ``doc_id``, ``text`` and ``lang``; rows with a NULL in
    one of them teach nothing.  A text that is NULL, empty or without a
    letter is ``und``, and so is every text when nothing was learned.  A tie
    goes to the language whose name sorts first.
    """
    rows = labelled.select("doc_id", "text", "lang").dropna().where(F.length("text").between(200, 20_000))
    taken: dict[str, list[str]] = {}
    for r in sample_per_label(rows, "lang", SAMPLE_DOCUMENTS).toLocalIterator():
        taken.setdefault(r["lang"], []).append(r["text"])
    per_text = 4 * SAMPLE_LETTERS // SAMPLE_DOCUMENTS
    samples = tuple((lang, " ".join(t[:per_text] for t in texts)[: 2 * SAMPLE_LETTERS]) for lang, texts in sorted(taken.items()))

    def run(batches):
        for batch in batches:
            found = predict(batch.column("text").to_pylist(), samples)
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), pa.array([x for x, _ in found], pa.string()), pa.array([y for _, y in found], pa.float64())],
                ["doc_id", "lang_pred", "score"])

    kind = documents.schema["doc_id"].dataType.simpleString()
    return documents.select("doc_id", "text").mapInArrow(run, f"doc_id {kind}, lang_pred string, score double")


def language_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Language of each document; a third of the labels stays unread for a fair test."""
    documents = read_table(spark, tables_dir, "documents")
    held_out = remainder("doc_id", 3) == 1
    found = identify_languages(documents, documents.where(~held_out))
    return found.select("doc_id", held_out.alias("held_out"), "lang_pred", "score")

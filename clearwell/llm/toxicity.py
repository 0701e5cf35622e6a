"""Score how toxic a text is by a weighted lexicon.

Text is folded first, so that look-alike letters, accents and digits written
for letters don't hide a word.  An Aho-Corasick automaton finds all entries
in one pass; phrases that use a word harmlessly cancel it.  The weights found
are set against the length of the text.  Entries, weights and the curve that
turns them into a score are learned from labelled documents.
"""

from __future__ import annotations

import re
import unicodedata
from collections import Counter
from collections.abc import Callable
from functools import lru_cache
from math import log, log1p

import ahocorasick
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from clearwell.llm.texts import fit_logistic, labelled_texts, logistic, remainder, sample_per_label
from clearwell.sources.tables import read_table

#: Greek and Cyrillic letters, digits and signs that pass for a Latin letter.
#: i, l and 1 are one letter after folding.
LOOKALIKES = {
    "a": "аαΑА4@", "b": "ВΒЬ8", "c": "сСϲ", "d": "ԁ", "e": "еЕΕε3", "g": "ɡ9", "h": "һНΗ", "i": "іІιΙlL1ӏ|", "j": "јЈ", "k": "кКκΚ",
    "m": "МΜм", "n": "ΝпηΠ", "o": "оОοΟ0", "p": "рРρΡ", "s": "ѕЅ5$", "t": "тТτΤ7", "u": "υц", "v": "νѵ", "w": "ԝω", "x": "хХχΧ", "y": "уУγΥ", "z": "ΖᴢZ",
}
#: Common insults, known even where few labels are.
INSULTS = ("idiot", "idiots", "moron", "morons", "stupid", "loser", "losers", "scum", "pathetic", "worthless", "disgusting", "trash", "clown", "imbecile", "dumbass", "retard")
#: Phrases in which such a word is harmless.
HARMLESS = ("trash can", "trash cans", "trash bin", "the trash out", "out the trash", "trash collection", "clown fish", "circus clown", "class clown", "sore loser", "stupid mistake")
INSULT_WEIGHT = 4.0
#: Labelled documents of each label to learn from, and of those the longest.
SAMPLE, LONGEST = 4000, 20_000
#: Toxic documents that must share a word or stem, and words that must share a stem.
SUPPORT, STEM_WORDS, STEM_LETTERS = 4, 4, (4, 5, 6)
#: Times by which an entry's share of toxic documents exceeds that of clean ones, at least.
RATIO = 8

Entry = tuple[str, float, bool]


def _fold_table() -> dict[int, str | None]:
    """Accented letters to their base letter, then look-alikes; joiners and soft hyphens go."""
    table: dict[int, str | None] = {}
    for code in [*range(0xC0, 0x250), *range(0x1E00, 0x1F00)]:
        base = unicodedata.normalize("NFD", chr(code))[0].lower()
        if base.isascii():
            table[code] = "i" if base == "l" else base
    table |= {ord(upper): upper.lower() for upper in map(chr, range(65, 91))}
    table |= {ord(c): letter for letter, alike in LOOKALIKES.items() for c in alike}
    return table | dict.fromkeys([0xAD, 0x200B, 0x200C, 0x200D, 0x2060, 0xFEFF, *range(0x300, 0x370)])


FOLD = _fold_table()


def fold(text: str) -> str:
    return text.translate(FOLD)


def _words(text: str) -> set[str]:
    return set(re.findall(r"[^\W\d_]+", fold(text)))


def learn_lexicon(toxic: list[str], clean: list[str]) -> tuple[Entry, ...]:
    """(folded word or stem, weight, whether it is a stem), from documents of both labels."""
    in_toxic = Counter(w for t in toxic for w in _words(t))
    in_clean = Counter(w for t in clean for w in _words(t))

    def weight(a: int, b: int) -> float:
        return log((a + 0.5) / (len(toxic) + 1)) - log((b + 0.5) / (len(clean) + 1))

    def telling(a: int, b: int) -> bool:
        return a * len(clean) >= RATIO * b * len(toxic)

    marked = {w: n for w, n in in_toxic.items() if telling(n, in_clean[w])}
    found: dict[str, Entry] = {fold(w): (fold(w), INSULT_WEIGHT, False) for w in INSULTS if in_clean[fold(w)] * 3 <= in_toxic[fold(w)] + 3}
    stems = Counter()
    for size in STEM_LETTERS:
        uses, words, clean_uses = Counter(), Counter(), Counter()
        for w, n in marked.items():
            if n >= 2:
                uses[w[:size]] += n
                words[w[:size]] += 1
        for w, n in in_clean.items():
            clean_uses[w[:size]] += n
        for s, n in uses.items():
            if words[s] >= STEM_WORDS and n >= 2 * SUPPORT and telling(n, clean_uses[s]) and not any(s[:k] in stems for k in STEM_LETTERS if k < size):
                stems[s] = n
                found[s] = (s, weight(n, clean_uses[s]), True)
    for w, n in marked.items():
        if n >= SUPPORT and len(w) > 2 and not any(w[:k] in stems for k in STEM_LETTERS):
            found[w] = (w, weight(n, in_clean[w]), False)
    return tuple(sorted(found.values()))


@lru_cache(maxsize=2)
def _automaton(lexicon: tuple[Entry, ...], harmless: tuple[str, ...]) -> ahocorasick.Automaton:
    entries: dict[str, tuple] = {word: (len(word), weight, stem) for word, weight, stem in lexicon}
    entries |= {fold(phrase): (len(phrase), 0.0, False) for phrase in harmless}
    automaton = ahocorasick.Automaton()
    for word, value in (entries or {"\0": (1, 0.0, False)}).items():
        automaton.add_word(word, value)
    automaton.make_automaton()
    return automaton


def total_weight(text: str | None, lexicon: tuple[Entry, ...], harmless: tuple[str, ...] = HARMLESS) -> float:
    """Weights of all entries that stand in the text as words, but for those in harmless phrases."""
    folded = fold(text or "")
    hits, safe = [], []
    for end, (size, weight, stem) in _automaton(lexicon, harmless).iter(folded):
        start = end + 1 - size
        if (start and folded[start - 1].isalpha()) or (not stem and folded[end + 1 : end + 2].isalpha()):
            continue
        (hits if weight else safe).append((start, end, weight))
    return sum(w for a, b, w in hits if not any(x <= a and b <= y for x, y, _ in safe))


def features(text: str | None, lexicon: tuple[Entry, ...]) -> list[float]:
    weight = total_weight(text, lexicon)
    return [log1p(weight), log1p(1000 * weight / (200 + len(text or "")))]


def train(toxic: list[str], clean: list[str]) -> tuple[tuple[Entry, ...], list[float]]:
    """A lexicon and the curve over its weights; the curve has a fixed form when a label is missing."""
    lexicon = learn_lexicon(toxic, clean)
    if not toxic or not clean:
        return lexicon, [2.0, 1.0, -4.0]
    texts = [(t, 1) for t in toxic] + [(t, 0) for t in clean]
    return lexicon, fit_logistic([features(t, lexicon) for t, _ in texts], [y for _, y in texts])


def toxicity_score(labelled: DataFrame, sample: int = SAMPLE) -> Callable[[str], Column]:
    """A column function that scores a text from 0 to 1, learned from ``labelled``.

    ``labelled`` has ``doc_id``, ``text`` and ``toxic`` (1 or 0); rows with a
    NULL in one of them teach nothing.  The driver reads at most ``sample``
    rows of each label.  NULL and empty texts have no weight and score low.
    """
    rows = labelled.select("doc_id", "text", "toxic").dropna().where(F.col("toxic").isin(0, 1) & (F.length("text") <= LONGEST))
    texts: dict[int, list[str]] = {1: [], 0: []}
    for r in sample_per_label(rows, "toxic", sample).toLocalIterator():
        texts[r["toxic"]].append(r["text"])
    lexicon, curve = train(texts[1], texts[0])

    @F.pandas_udf("double")
    def score(text: pd.Series) -> pd.Series:
        return pd.Series([logistic(curve, features(t, lexicon)) for t in text], dtype="float64")

    return score


def remove_toxic(documents: DataFrame, labelled: DataFrame, limit: float = 0.5) -> DataFrame:
    """The documents that score below ``limit``, with all their columns."""
    return documents.where(toxicity_score(labelled)("text") < limit)


def toxicity_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Toxicity score of each document; a fifth of the labels stays unread for a fair test."""
    documents = read_table(spark, tables_dir, "documents").select("doc_id", "text")
    held_out = remainder("doc_id", 5) == 0
    labels = read_table(spark, tables_dir, "labels").where(~held_out).select("doc_id", "toxic")
    score = toxicity_score(labelled_texts(documents, labels, "toxic", SAMPLE))
    scored = documents.select("doc_id", score("text").alias("score"))
    return scored.select("doc_id", held_out.alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted"))

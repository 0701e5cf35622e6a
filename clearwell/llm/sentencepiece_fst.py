"""Encode text to the pieces of a SentencePiece model, and decode it, by a weighted transducer.

The transducer maps text to pieces.  Its arcs write blanks as the model does,
read one piece each, or fall back to the bytes of a character that no piece
has.  An arc costs nothing where the model's merges would stop between its
piece and the one before, and infinitely much where they would go on, so the
cheapest path through a text is the model's own segmentation, and the only
one that costs nothing.
"""

from __future__ import annotations

import math
import os
import re
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession

from clearwell.sources.tables import read_table

BLANK = "▁"
MODEL = "piece_bpe_32k.model"
#: Words, and pairs of pieces, that are remembered.
REMEMBERED = 300_000
#: Words of up to this many characters are solved together, and so many at once.
SHORT = 40
TOGETHER = 10_000
#: Bits of a character in the key of an arc's next character.
CODE_BITS = 21
#: Documents encoded at once.  Their characters and words take far more memory than their ids.
READ = 128

Piece = tuple[str, float]


def _fields(message: bytes) -> dict[int, int | bytes]:
    """The last value of each field of a protocol buffer message, by number."""
    at, out = 0, {}

    def number() -> int:
        nonlocal at
        value = shift = 0
        while True:
            byte = message[at]
            at, value, shift = at + 1, value | (byte & 127) << shift, shift + 7
            if byte < 128:
                return value

    while at < len(message):
        tag = number()
        if tag & 7 == 0:
            out[tag >> 3] = number()
        else:
            size = {1: 8, 5: 4}.get(tag & 7) or number()
            out[tag >> 3] = message[at : at + size]
            at += size
    return out


def _check_settings(model: bytes) -> None:
    """Refuse a model whose ids the transducer would not give."""
    parts = _fields(model)
    trainer, normaliser = _fields(parts.get(2, b"")), _fields(parts.get(3, b""))
    if trainer.get(3, 1) != 2 or trainer.get(24, 0):
        raise ValueError("only byte-pair models with blanks before words are supported")
    if normaliser.get(2) or (normaliser.get(3, 1), normaliser.get(4, 1), normaliser.get(5, 1)) != (1, 0, 1):
        raise ValueError("only models that leave the text as it is, but for a blank before it, are supported")


def read_pieces(path: str) -> tuple[Piece, ...]:
    """Text and score of each piece of a model file, by id.

    A model of another type than byte-pair, or one that normalises text,
    raises ValueError.
    """
    from sentencepiece import SentencePieceProcessor

    model = SentencePieceProcessor(model_file=path)
    _check_settings(model.serialized_model_proto())
    special = lambda i: model.is_control(i) or model.is_unknown(i) or model.is_unused(i)
    return tuple(("" if special(i) else model.id_to_piece(i), model.get_score(i)) for i in range(model.vocab_size()))


def split_words(texts: list[str | None]) -> tuple[pa.DictionaryArray, np.ndarray]:
    """The words of all texts, and the number of words before each text and after the last.

    A word is a run of blanks with what follows up to the next blank or line
    end, or a line end.
    """
    written = [BLANK + text.replace(" ", BLANK) if text else "" for text in texts]
    bounds = np.cumsum([0, *map(len, written)])
    whole = "".join(written)
    codes = np.frombuffer(whole.encode("utf-32-le"), np.uint32)
    line, blank = codes == ord("\n"), codes == ord(BLANK)
    first = line.copy()
    first[1:] |= line[:-1] | (blank[1:] & ~blank[:-1])
    first[bounds[:-1][np.diff(bounds) > 0]] = True
    starts = np.flatnonzero(first)
    widths = np.ones(len(codes), np.uint8)
    for wider in (0x80, 0x800, 0x10000):
        widths += codes >= wider
    sizes = np.add.reduceat(widths, starts, dtype=np.int64) if len(starts) else starts
    offsets = np.concatenate([[0], np.cumsum(sizes)]).astype(np.int64)
    words = pa.Array.from_buffers(pa.large_string(), len(starts), [None, pa.py_buffer(offsets), pa.py_buffer(whole.encode())])
    return words.dictionary_encode(), np.searchsorted(starts, bounds)


class Transducer:
    """Segments and joins text with the pieces of one model."""

    def __init__(self, pieces: tuple[Piece, ...]):
        self.texts = [text for text, _ in pieces]
        self.bytes = {int(t[3:5], 16): i for i, t in enumerate(self.texts) if re.fullmatch("<0x[0-9A-F]{2}>", t)}
        of_bytes = set(self.bytes.values())
        self.ids = {t: i for i, t in enumerate(self.texts) if t and i not in of_bytes}
        self.scores = {t: pieces[i][1] for t, i in self.ids.items()}
        self.longest = max(map(len, self.ids), default=1)
        self.raw = [t.replace(BLANK, " ").encode() for t in self.texts]
        for value, i in self.bytes.items():
            self.raw[i] = bytes([value])
        self.stops: dict[tuple[str, str], bool] = {}
        #: Pieces that merges reach; no path takes another.
        self.arcs = {t: i for t, i in self.ids.items() if len(t) == 1 or self.merged(t) == [t]}
        starts = {"": 0}
        for text in self.arcs:
            for size in range(1, len(text) + 1):
                starts.setdefault(text[:size], len(starts))
        #: How the beginnings of arcs go on: the beginning before and the next character, in one number each.
        self.nexts = pd.Index([starts[t[:-1]] << CODE_BITS | ord(t[-1]) for t in starts if t], dtype="int64")
        self.arc_of = np.array([self.arcs.get(t, -1) for t in starts])
        self.sizes = np.array([*map(len, self.texts)])
        #: Pairs of arcs seen so far, each in one number, and whether merges leave them as they are.
        self.pairs, self.free = pd.Index([], dtype="int64"), np.zeros(0, bool)
        self.new_pairs: dict[int, bool] = {}
        #: Solved words by number, their ids in one column, and where those of each word begin.
        self.words: dict[str, int] = {}
        self.word_ids, self.begins = np.zeros(0, np.int32), np.zeros(1, np.int64)

    def merged(self, text: str) -> list[str]:
        """The model's definition: join the best-scored neighbours, the first of equals, until none is a piece."""
        parts, scores, none = list(text), self.scores, -math.inf
        found = [scores.get(a + b, none) for a, b in zip(parts, parts[1:])]
        while found and (best := max(found)) > none:
            at = found.index(best)
            parts[at : at + 2] = [parts[at] + parts[at + 1]]
            del found[at]
            if at:
                found[at - 1] = scores.get(parts[at - 1] + parts[at], none)
            if at < len(found):
                found[at] = scores.get(parts[at] + parts[at + 1], none)
        return parts

    def stop_between(self, before: str, piece: str) -> bool:
        """Whether merges leave the two as they are."""
        key = (before, piece)
        found = self.stops.get(key)
        if found is None:
            if len(self.stops) > REMEMBERED:
                self.stops.clear()
            found = self.stops[key] = self.merged(before + piece) == [before, piece]
        return found

    def word(self, text: str) -> list[int]:
        """Ids on the path through a word that costs nothing, the longest arcs tried first.

        A character that is no piece is an arc of its bytes.  A place that
        led nowhere after one piece is not tried again after it.
        """
        arcs, stop, end = self.arcs, self.stop_between, len(text)
        path: list[tuple[int, str, int]] = []  # where a piece begins, the piece before, its size
        start, before, size = 0, "", min(self.longest, end)
        dead = set()
        while start < end:
            while size:
                piece = text[start : start + size]
                if piece in arcs:
                    if (not before or stop(before, piece)) and (start + size, piece) not in dead:
                        break
                elif size == 1:
                    piece = ""
                    break
                size -= 1
            if size:
                path.append((start, before, size))
                start, before = start + size, piece
                size = min(self.longest, end - start)
            else:
                dead.add((start, before))
                start, before, size = path.pop()
                size -= 1
        out: list[int] = []
        for start, _, size in path:
            piece = text[start : start + size]
            out += [arcs[piece]] if piece in arcs else [self.bytes.get(b, 0) for b in piece.encode("utf-8", "replace")]
        return out

    def costs_nothing(self, before: np.ndarray, arcs: np.ndarray) -> np.ndarray:
        """For each arc, whether it costs nothing after the one before it; -1 stands before a word."""
        keys = (before + 1) * len(self.texts) + arcs
        at = self.pairs.get_indexer(keys)
        out, unknown = np.zeros(len(keys), bool), at < 0
        out[~unknown] = self.free[at[~unknown]]
        if unknown.any():
            new, back = np.unique(keys[unknown], return_inverse=True)
            out[unknown] = np.array([self.pair_is_free(key) for key in new.tolist()])[back]
        return out

    def pair_is_free(self, key: int) -> bool:
        """Whether the second arc of a pair costs nothing after the first."""
        found = self.new_pairs.get(key)
        if found is None:
            before, arc = divmod(key, len(self.texts))
            pair = [self.texts[before - 1], self.texts[arc]]
            found = self.new_pairs[key] = not before or self.merged("".join(pair)) == pair
        return found

    def keep_pairs(self) -> None:
        """Move new pairs to the columns of known ones, which take less memory, once they are many."""
        if len(self.new_pairs) > 5000 + len(self.pairs) // 8:
            if len(self.pairs) > 4 * REMEMBERED:
                self.pairs, self.free = self.pairs[:0], self.free[:0]
            self.pairs = self.pairs.append(pd.Index(list(self.new_pairs), dtype="int64"))
            self.free = np.append(self.free, list(self.new_pairs.values()))
            self.new_pairs = {}

    def short_words(self, words: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """Ids on the paths through many words that cost nothing, and how many each word has.

        A word with a character that is no piece has none.  All arcs are laid
        over all words first.  Then the paths grow by one character at a time,
        in all words at once.  At most one arc that ends at a place goes on
        from a path that costs nothing.
        """
        codes = np.frombuffer("\0".join([*words, ""]).encode("utf-32-le"), np.uint32).astype(np.int64)
        sizes = np.fromiter(map(len, words), np.int64, len(words))
        ends = np.cumsum(sizes + 1) - 1
        starts = ends - sizes
        codes[ends] = -1  # no arc goes on from here
        place, known, laid = np.arange(len(codes)), np.zeros(len(codes), np.int64), []
        for size in range(self.longest + 1):
            known = self.nexts.get_indexer(known << CODE_BITS | codes[place + size]) + 1
            place, known = place[known > 0], known[known > 0]
            arcs = self.arc_of[known]
            laid.append((place[arcs >= 0], arcs[arcs >= 0]))
        begin, arcs = map(np.concatenate, zip(*laid))
        end = begin + self.sizes[arcs]
        done = (end - np.repeat(starts, sizes + 1)[begin]).astype(np.uint8)
        order = np.argsort(done, kind="stable")
        last = np.full(len(codes), -2)  # the arc by which a path comes to a place
        last[starts] = -1
        for now in np.split(order, np.flatnonzero(np.diff(done[order])) + 1):
            now = now[last[begin[now]] > -2]
            now = now[self.costs_nothing(last[begin[now]], arcs[now])]
            last[end[now]] = arcs[now]
        taken = np.zeros(len(codes), bool)
        place = ends[last[ends] >= 0]
        while len(place):
            taken[place] = True
            place = place - self.sizes[last[place]]
            place = place[last[place] >= 0]
        return last[taken], np.diff(np.cumsum(taken)[ends], prepend=0)

    def solve(self, words: list[str]) -> None:
        """Remember the ids of some words."""
        short = [word for word in words if len(word) <= SHORT]
        others = [word for word in words if len(word) > SHORT]
        for start in range(0, len(short), TOGETHER):
            part = short[start : start + TOGETHER]
            ids, sizes = self.short_words(part)
            self.keep_pairs()
            self.remember([word for word, size in zip(part, sizes.tolist()) if size], ids, sizes[sizes > 0])
            others += [word for word, size in zip(part, sizes.tolist()) if not size]
        if others:
            found = [self.word(word) for word in others]
            self.remember(others, np.array([i for ids in found for i in ids]), np.array([*map(len, found)]))

    def remember(self, words: list[str], ids: np.ndarray, sizes: np.ndarray) -> None:
        """Keep solved words, whose ids follow each other in one column."""
        self.words.update(zip(words, range(len(self.words), len(self.words) + len(words))))
        self.begins = np.append(self.begins, self.begins[-1] + np.cumsum(sizes))
        self.word_ids = np.append(self.word_ids, ids.astype(np.int32))

    def encode_texts(self, texts: list[str | None]) -> pa.ListArray:
        """Ids of each text.  No piece crosses the end of a word, so each different word is solved once."""
        words, bounds = split_words(texts)
        different = words.dictionary.to_pylist()
        if len(self.words) > REMEMBERED:
            self.words, self.word_ids, self.begins = {}, self.word_ids[:0], self.begins[:1]
        self.solve([word for word in different if word not in self.words])
        which = np.array([self.words[word] for word in different], np.int64)[words.indices.to_numpy()]
        begins = self.begins[which]
        counts = self.begins[which + 1] - begins
        after = np.concatenate([[0], np.cumsum(counts)])
        places = np.repeat(begins - after[:-1], counts)
        places += np.arange(after[-1])
        return pa.ListArray.from_arrays(pa.array(after[bounds], pa.int32()), pa.array(self.word_ids[places]))

    def encode(self, text: str | None) -> list[int]:
        return self.encode_texts([text])[0].as_py()

    def decode(self, ids: list[int]) -> str:
        """The text again; a blank sign of the text itself comes back as a space."""
        return b"".join(map(self.raw.__getitem__, ids)).decode("utf-8", "replace")[1:]


@lru_cache(maxsize=2)
def _transducer(pieces: tuple[Piece, ...]) -> Transducer:
    return Transducer(pieces)


def encode_batches(model: Transducer, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The columns of :func:`encode_documents`, a few documents at a time."""
    raw = pa.array(model.raw, pa.binary())
    for part in (batch.slice(start, READ) for batch in batches for start in range(0, batch.num_rows, READ)):
        texts = part.column("text").to_pylist()
        ids = model.encode_texts(texts)
        back = pc.binary_join(pa.ListArray.from_arrays(ids.offsets, raw.take(ids.values)), b"").to_pylist()
        yield pa.RecordBatch.from_pydict({
            "doc_id": part.column("doc_id"), "ids": ids, "n_pieces": pc.list_value_length(ids).cast(pa.int64()),
            "exact": pa.array([b.decode("utf-8", "replace")[1:] == (text or "") for b, text in zip(back, texts)], pa.bool_()),
        })


def encode_documents(documents: DataFrame, pieces: tuple[Piece, ...]) -> DataFrame:
    """(doc_id, ids, n_pieces, exact) for each document.

    ``exact`` tells whether the ids decode to the very text.  NULL and empty
    texts have no ids and are exact.  Repeated rows each give their own row;
    other columns are ignored.
    """
    def run(batches):
        return encode_batches(_transducer(pieces), batches)

    kind = documents.schema["doc_id"].dataType.simpleString()
    return documents.select("doc_id", "text").mapInArrow(run, f"doc_id {kind}, ids array<int>, n_pieces long, exact boolean")


def decode_documents(encoded: DataFrame, pieces: tuple[Piece, ...]) -> DataFrame:
    """(doc_id, text) from (doc_id, ids); NULL ids give NULL."""
    def run(batches):
        model = _transducer(pieces)
        for batch in batches:
            texts = [None if ids is None else model.decode(ids) for ids in batch.column("ids").to_pylist()]
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(texts, pa.string())], ["doc_id", "text"])

    kind = encoded.schema["doc_id"].dataType.simpleString()
    return encoded.select("doc_id", "ids").mapInArrow(run, f"doc_id {kind}, text string")


def default_model() -> str:
    """The model in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], MODEL)


def piece_report(spark: SparkSession, tables_dir: str, model: str | None = None) -> DataFrame:
    """Piece ids of each document, and whether they give its text back."""
    return encode_documents(read_table(spark, tables_dir, "documents"), read_pieces(model or default_model()))

"""Encoding and decoding by a SentencePiece model of the merge type, exactly as its merges would.

Merging joins the best-scored pair of neighbours until no pair is a piece.  The result is the
only way to cut a text into pieces of which each two neighbours, joined and merged anew, fall
apart at the same place.  So it is found without merging the text: an Aho-Corasick automaton
gives the longest piece at every place, a piece that doesn't suit the one before gives way to
its next shorter beginning, and places from which no way leads on are marked in a field, so
that none is tried twice.  The time grows with the text's length, however long its words are.

Short words, nearly all of a text, are merged after all, but thousands at a time: each step joins
the best pair of every word at once.
"""

from __future__ import annotations

import codecs
import re
from array import array
from collections.abc import Iterator
from itertools import chain, pairwise
from typing import NamedTuple

import ahocorasick
import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, IntegerType, StringType, StructType
from sentencepiece import sentencepiece_model_pb2

from ledgerlane.llm.kept import Kept

SPACE = "▁"
BATCH_TEXT = 1_000_000
BATCH_PARTS = 200_000
LONG = 64
# No piece holds a line's end or a space after something else, nor a Latin letter beside a sign or
# digit, so these parts of a text are encoded by themselves.
LETTER, SIGN = r"A-Za-z\u00c0-\u024f", r"\x00-\x09\x0b-@\[-`{-\x7f"
PARTS = re.compile(f"\n|{SPACE}*[{LETTER}]++(?=[{SIGN}{SPACE}\n]|$)|{SPACE}*[{SIGN}]++(?=[{LETTER}{SPACE}\n]|$)|{SPACE}*[^{SPACE}\n]+|{SPACE}+").findall
CROSSING = re.compile(f"\n|[^{SPACE}]{SPACE}|[{LETTER}][{SIGN}]|[{SIGN}][{LETTER}]").search


class Model(NamedTuple):
    """What a model file says: its pieces in the order of their ids, and what each id is."""

    pieces: list[str]
    scores: list[float]
    kinds: list[int]
    unknown: str
    prefix: bool


NORMAL, UNKNOWN, CONTROL, OWN, UNUSED, BYTE = 1, 2, 3, 4, 5, 6


def load_model(spark: SparkSession | None, path: str) -> Model:
    """Read a merge-type model that leaves texts as they are but for spaces; others are refused."""
    if "://" in path:
        content = bytes(spark.read.format("binaryFile").load(path).first().content)
    else:
        with open(path, "rb") as f:
            content = f.read()
    found = sentencepiece_model_pb2.ModelProto.FromString(content)
    form = found.normalizer_spec
    if found.trainer_spec.model_type != found.trainer_spec.BPE or form.precompiled_charsmap or form.remove_extra_whitespaces:
        raise ValueError("only models of the merge type that keep texts as they are can be used")
    pieces, kinds = [p.piece for p in found.pieces], [p.type for p in found.pieces]
    if any(kind in (OWN, UNUSED) for kind in kinds) or BYTE not in kinds:
        raise ValueError("only models with byte pieces and without pieces of the user's own can be used")
    return Model(pieces, [p.score for p in found.pieces], kinds, found.trainer_spec.unk_surface, form.add_dummy_prefix)


def _one_each(error: UnicodeDecodeError) -> tuple[str, int]:
    """Every byte that isn't part of a character becomes a replacement character."""
    return "�" * (error.end - error.start), error.end


codecs.register_error("single-bytes", _one_each)


class Merger:
    """Merges the characters of many short words side by side."""

    WORDS = 4096
    NONE = np.iinfo(np.int64).max

    def __init__(self, ids: dict[str, int], scores: dict[str, float]):
        self.symbols = np.full(0x110000, -1, np.int32)
        for piece, i in ids.items():
            if len(piece) == 1:
                self.symbols[ord(piece)] = i
        places = {score: at for at, score in enumerate(sorted(set(scores.values()), reverse=True))}
        pairs = sorted(
            (ids[piece[:n]] << 32 | ids[piece[n:]], places[scores[piece]] * LONG, i)
            for piece, i in ids.items()
            for n in range(1, len(piece))
            if piece[:n] in ids and piece[n:] in ids
        )
        # The last entry, which no pair equals, is where a search for a pair beyond all others ends.
        self.pairs, self.ranks, self.joined = np.array([*pairs, (self.NONE, self.NONE, -1)], np.int64).T.copy()

    def _joint(self, left: np.ndarray, right: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Rank and id of the piece that each two neighbours make; no piece ranks last."""
        wanted = left.astype(np.int64) << 32 | right
        at = np.searchsorted(self.pairs, wanted)
        return np.where(self.pairs[at] == wanted, self.ranks[at], self.NONE), self.joined[at]

    def merge(self, words: set[str]) -> Iterator[tuple[str, bytes | None]]:
        """Every word with its ids; None if a character is no piece."""
        by_size = sorted(words, key=len)
        for start in range(0, len(by_size), self.WORDS):
            some = by_size[start : start + self.WORDS]
            yield from zip(some, self._merge(some), strict=True)

    def _merge(self, words: list[str]) -> Iterator[bytes | None]:
        size, count = len(words[-1]), len(words)
        text = "".join([word.ljust(size) for word in words]).encode("utf-32-le", "surrogatepass")
        inside = np.arange(size)[:, None] < np.fromiter(map(len, words), np.int64, count)
        # A row for each character's place and one for the end, a column for each word; -1 is no piece.
        symbols = np.full((size + 1, count), -1, np.int32)
        symbols[:size] = np.where(inside, self.symbols[np.frombuffer(text, np.uint32).reshape(count, size).T], -1)
        known = ((symbols[:size] >= 0) == inside).all(axis=0)
        places = np.arange(size + 1)[:, None]
        after = np.repeat(np.minimum(places + 1, size), count, axis=1)
        before = np.repeat(np.where(places > 0, places - 1, size), count, axis=1)
        ranks, joined = np.full(symbols.shape, self.NONE), np.full(symbols.shape, -1)
        ranks[:-1], joined[:-1] = self._joint(symbols[:-1], symbols[1:])
        # A rank leaves room for the place, so that the first of equal pairs comes first.
        ranks[:-1] += np.where(ranks[:-1] < self.NONE, places[:-1], 0)
        while (word := np.flatnonzero((best := ranks.min(axis=0)) < self.NONE)).size:
            at = best[word] % LONG
            gone, piece = after[at, word], joined[at, word]
            following, previous = after[gone, word], before[at, word]
            symbols[at, word], symbols[gone, word], ranks[gone, word] = piece, -1, self.NONE
            after[at, word], before[following, word] = following, at
            for place, left, right in ((at, piece, symbols[following, word]), (previous, symbols[previous, word], piece)):
                rank, joined[place, word] = self._joint(left, right)
                ranks[place, word] = np.where(rank < self.NONE, rank + place, self.NONE)
        rows = symbols.T
        ids, ends = rows[rows >= 0].tobytes(), np.cumsum((rows >= 0).sum(axis=1)) * 4
        for whole, (start, end) in zip(known.tolist(), pairwise([0, *ends.tolist()]), strict=True):
            yield ids[start:end] if whole else None


class PieceCodec:
    """Encodes texts and decodes ids."""

    def __init__(self, model: Model):
        self.model = model
        normal = [(p, i) for i, (p, kind) in enumerate(zip(model.pieces, model.kinds, strict=True)) if kind == NORMAL]
        self.ids = dict(normal)
        self.scores = {p: model.scores[i] for p, i in normal}
        self.bytes = {int(p[3:5], 16): i for i, (p, kind) in enumerate(zip(model.pieces, model.kinds, strict=True)) if kind == BYTE}
        self.automaton = ahocorasick.Automaton()
        for piece, _ in normal:
            self.automaton.add_word(piece, len(piece) - 1)
        self.automaton.make_automaton()
        self.fitting = Kept(self._fitting, 150_000)
        self.shorter = Kept(self._shorter, 50_000)
        self.merger = Merger(self.ids, self.scores)
        self.parts: dict[str, bytes] = {}
        # An ASCII byte is a character wherever it stands; other bytes need their neighbours.
        ascii_byte = [kind == BYTE and int(p[3:5], 16) < 128 for p, kind in zip(model.pieces, model.kinds, strict=True)]
        self.plain = np.array([kind == NORMAL for kind in model.kinds]) | ascii_byte
        self.texts = [chr(int(p[3:5], 16)) if plain else p.replace(SPACE, " ") for p, plain in zip(model.pieces, ascii_byte, strict=True)]
        # Pieces that reach over such places would need the text in one part.
        self.split = (lambda text: [text]) if any(map(CROSSING, self.ids)) else PARTS

    def merge(self, text: str) -> list[str]:
        """The pieces of a short text by merging its characters."""
        parts, score = list(text), self.scores.get
        while True:
            pairs = [(-s, i) for i in range(len(parts) - 1) if (s := score(parts[i] + parts[i + 1])) is not None]
            if not pairs:
                return parts
            i = min(pairs)[1]
            parts[i : i + 2] = [parts[i] + parts[i + 1]]

    def _fitting(self, pair: tuple[str, str]) -> str:
        """The longest beginning of the second piece that stays apart from the first when both are merged anew.

        Without a first one, the longest that merges make at all.  Empty if there is none.
        """
        before, piece = pair
        while piece and self.merge(before + piece) != ([before, piece] if before else [piece]):
            piece = self.shorter[piece]
        return piece

    def _shorter(self, piece: str) -> str:
        """The longest piece that the given one begins with, or its first character; empty below that."""
        return next((piece[:n] for n in range(len(piece) - 1, 1, -1) if piece[:n] in self.ids), piece[:1] if len(piece) > 1 else "")

    def cut(self, text: str) -> list[str]:
        """The pieces of a text; a character that is no piece stands by itself."""
        size = len(text)
        ends = [*range(1, size + 1)]
        # Matches come by their ends, so the last one from a place is its longest.
        for last, back in self.automaton.iter(text):
            ends[last - back] = last + 1
        failed, found, at, fitting = bytearray(size + 1), [], 0, self.fitting
        before, piece = "", text[: ends[0]]
        while at < size:
            piece = fitting[before, piece]
            while piece and failed[at + len(piece)]:
                piece = fitting[before, self.shorter[piece]]
            if piece:
                found.append(piece)
                at += len(piece)
                before = piece
                if at < size:
                    piece = text[at : ends[at]]
            else:
                failed[at] = 1
                at -= len(before)
                piece = self.shorter[found.pop()]
                before = found[-1] if found else ""
        return found

    def _part(self, text: str) -> bytes:
        pieces, known = self.cut(text), self.ids
        try:
            return array("i", [known[piece] for piece in pieces]).tobytes()
        except KeyError:
            ids = [[known[p]] if p in known else [self.bytes[b] for b in p.encode("utf-8", "replace")] for p in pieces]
            return array("i", [i for found in ids for i in found]).tobytes()

    def _known(self, words: set[str]) -> dict[str, bytes]:
        """The ids of all these words.  Short ones are kept; when they are too many, only those needed now stay."""
        if len(self.parts) > BATCH_PARTS:
            self.parts = {word: self.parts[word] for word in words & self.parts.keys()}
        fresh = words - self.parts.keys()
        long = {word: self._part(word) for word in fresh if len(word) >= LONG}
        self.parts.update((word, self._part(word) if ids is None else ids) for word, ids in self.merger.merge(fresh - long.keys()))
        return self.parts | long if long else self.parts

    def encode(self, text: str | None) -> np.ndarray:
        """Ids of a text; a null or empty text has none."""
        return self.encode_all([text])[0]

    def encode_all(self, texts: list[str | None]) -> list[np.ndarray]:
        """Ids of each text, much faster than one text at a time."""
        start = SPACE if self.model.prefix else ""
        split = [self.split(start + text.replace(" ", SPACE)) if text else [] for text in texts]
        parts, found = list(chain.from_iterable(split)), []
        for at in range(0, len(parts), BATCH_PARTS):
            some = parts[at : at + BATCH_PARTS]
            found += map(self._known(set(some)).__getitem__, some)
        ends = np.cumsum([0, *map(len, split)]).tolist()
        return [np.frombuffer(b"".join(found[a:b]), np.int32) for a, b in pairwise(ends)]

    def forget(self) -> None:
        """Give back the memory of what was kept."""
        self.parts = {}
        self.fitting.forget()
        self.shorter.forget()
        pa.default_memory_pool().release_unused()

    def decode(self, ids: np.ndarray) -> str:
        """The text that ids stand for."""
        if len(ids) and self.model.kinds[ids[0]] == NORMAL and self.plain[ids].all():
            text = "".join(map(self.texts.__getitem__, ids.tolist()))
            # The space before the first word was added in encoding.
            return text.removeprefix(" ") if self.model.prefix else text
        found, run = [], bytearray()
        pieces, kinds = self.model.pieces, self.model.kinds
        starts = self.model.prefix
        for i in [*ids.tolist(), None]:
            if i is not None and kinds[i] == BYTE:
                run.append(int(pieces[i][3:5], 16))
                continue
            if run:
                found.append(run.decode("utf-8", "single-bytes"))
                run, starts = bytearray(), False
            if i is None or kinds[i] == CONTROL:
                continue
            piece = self.model.unknown if kinds[i] == UNKNOWN else pieces[i]
            found.append((piece.removeprefix(SPACE) if starts else piece).replace(SPACE, " "))
            starts = False
        return "".join(found)


_codecs: dict[str, PieceCodec] = {}


def _codec(shared: Broadcast, name: str) -> PieceCodec:
    """The worker's own codec, so that its tasks share what they have met."""
    if name not in _codecs:
        _codecs.clear()
        _codecs[name] = PieceCodec(shared.value)
    return _codecs[name]


class PieceTokenizer:
    """Encodes columns of text; the model goes to the workers once."""

    def __init__(self, spark: SparkSession, path: str):
        self.shared, self.name = spark.sparkContext.broadcast(load_model(spark, path)), path

    def encode(self, rows: DataFrame, text: str, ids: str, decoded: str | None = None) -> DataFrame:
        """Add the ids of a text as `ids` and, with `decoded`, the text that they stand for.

        A null or empty text has no ids.  Columns of those names are replaced, all others
        stay.  Rows leave in parts of bounded size, so long texts don't pile up.
        """
        shared, name = self.shared, self.name
        source = rows.withColumn("_text", F.col(text)).drop(ids, *([decoded] if decoded else []))

        def encode(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
            codec = _codec(shared, name)
            try:
                for batch in batches:
                    texts, start, size = batch.pop("_text").tolist(), 0, 0
                    for at, value in enumerate(texts, 1):
                        size += len(value or "")
                        if size > BATCH_TEXT or at == len(texts):
                            found = codec.encode_all(texts[start:at])
                            part = batch.iloc[start:at].assign(**{ids: found})
                            yield part.assign(**{decoded: [codec.decode(x) for x in found]}) if decoded else part
                            start, size = at, 0
            finally:
                # The worker lives on and serves other operators.
                codec.forget()

        schema = StructType([f for f in source.schema if f.name != "_text"]).add(ids, ArrayType(IntegerType()))
        return source.mapInPandas(encode, schema.add(decoded, StringType()) if decoded else schema)

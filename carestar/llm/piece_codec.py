"""Encoding texts to piece ids with a merge-type vocabulary, and decoding them.

A text is cut into segments between which no piece of the vocabulary can reach, so segments encode
on their own and frequent ones only once. Within a segment, an agenda holds the adjacent symbol
pairs that form a piece, best score first and leftmost first among equals; merging a pair adds the
pairs it makes possible. Every segment that is new to a worker is also encoded by the sentencepiece
library, in one call per Arrow batch; a difference stops the job.
"""

from __future__ import annotations

import hashlib
import heapq
import os
import re
import sys
from types import ModuleType

import pyarrow as pa
import sentencepiece
from pyspark.sql import DataFrame, SparkSession

from carestar.llm.batches import map_texts

SPACE = "▁"
# Segments a worker remembers; beyond it the memory starts anew, which costs time, not results.
REMEMBERED = 600_000
# Symbols up to which searching a list for the best pair beats keeping a heap.
SHORT = 60


class PieceCodec:
    """Encoder and decoder for one vocabulary with identity normalisation and byte fallback."""

    def __init__(self, model: bytes):
        self.library = sp = sentencepiece.SentencePieceProcessor(model_proto=model)
        size = sp.get_piece_size()
        self.pieces = [sp.id_to_piece(i) for i in range(size)]
        self.byte_ids = {int(self.pieces[i][3:5], 16): i for i in range(size) if sp.is_byte(i)}
        self.byte_of = {i: b for b, i in self.byte_ids.items()}
        ordinary = [i for i in range(size) if not (sp.is_byte(i) or sp.is_control(i) or sp.is_unknown(i))]
        self.id_of = {self.pieces[i]: i for i in ordinary}
        order = {score: n for n, score in enumerate(sorted({sp.get_score(i) for i in ordinary}, reverse=True))}
        self.rank_of = {self.pieces[i]: order[sp.get_score(i)] for i in ordinary}
        self.pieces = ["" if sp.is_control(i) else piece for i, piece in enumerate(self.pieces)]
        if sp.normalize("a  bﬁ ") != SPACE + SPACE.join(["a", "", "bﬁ", ""]) or len(self.byte_ids) < 256:
            raise ValueError("the vocabulary needs identity normalisation and byte fallback")
        self.segment = self._cutter()
        self.fence = len(sp.encode("\n"))
        self.ids_of: dict[str, str] = {}
        # Segments that decode to something else than themselves.
        self.changed: dict[str, str] = {}

    def _cutter(self) -> re.Pattern:
        """A pattern for segments: no piece holds the two characters on both sides of a cut.

        Cuts lie around line breaks, before blanks, and after letters that no piece continues with
        anything but such letters.
        """
        pairs = {p[i : i + 2] for p in self.id_of for i in range(len(p) - 1)}
        letters = {c for pair in pairs for c in pair if c.isalpha()}
        while open_ended := {a for a, b in pairs if a in letters and b not in letters}:
            letters -= open_ended
        if any(b == SPACE != a or "\n" in (a, b) for a, b in pairs):
            raise ValueError("the vocabulary joins words across blanks or lines")
        word = "".join(sorted(letters)) or SPACE
        return re.compile(rf"\n|{SPACE}*[^{SPACE}\n{word}]*[{word}]+|{SPACE}*[^{SPACE}\n{word}]+|{SPACE}+")

    def merge(self, segment: str) -> list[int]:
        """Piece ids of one segment."""
        parts = self._merge_short(segment) if len(segment) <= SHORT else self._merge_long(segment)
        try:
            return [self.id_of[part] for part in parts]
        except KeyError:
            ids: list[int] = []
            for part in parts:
                found = self.id_of.get(part)
                ids += [self.byte_ids[b] for b in part.encode()] if found is None else [found]
            return ids

    def _merge_short(self, segment: str) -> list[str]:
        """Pieces of a short segment: its agenda is a plain list, searched for the best rank each time."""
        rank_of, never = self.rank_of.get, len(self.rank_of)
        parts = [*segment]
        agenda = [rank_of(a + b, never) for a, b in zip(segment, segment[1:])]
        agenda.append(never)
        while (rank := min(agenda)) < never:
            i = agenda.index(rank)
            merged = parts[i] + parts.pop(i + 1)
            parts[i] = merged
            del agenda[i]
            if i + 1 < len(parts):
                agenda[i] = rank_of(merged + parts[i + 1], never)
            if i:
                agenda[i - 1] = rank_of(parts[i - 1] + merged, never)
        return parts

    def _merge_long(self, segment: str) -> list[str]:
        """Pieces of a segment of any length: its agenda is a heap.

        An entry of the agenda is a pair's rank and the place of its left symbol in one number. It
        is out of date if the rank noted at that place has changed.
        """
        rank_of, never = self.rank_of.get, len(self.rank_of)
        parts = [*segment, ""]
        last = len(segment)
        before, after = list(range(-1, last)), list(range(1, last + 2))
        ranks = [rank_of(a + b, never) for a, b in zip(segment, segment[1:])] + [never, never]
        agenda = [rank << 32 | i for i, rank in enumerate(ranks) if rank < never]
        heapq.heapify(agenda)
        while agenda:
            entry = heapq.heappop(agenda)
            left = entry & 0xFFFFFFFF
            if ranks[left] != entry >> 32:
                continue
            right = after[left]
            merged = parts[left] = parts[left] + parts[right]
            parts[right], ranks[right] = "", never
            after[left] = following = after[right]
            ranks[left] = never
            if following < last:
                before[following] = left
                ranks[left] = rank = rank_of(merged + parts[following], never)
                if rank < never:
                    heapq.heappush(agenda, rank << 32 | left)
            previous = before[left]
            if previous >= 0:
                ranks[previous] = rank = rank_of(parts[previous] + merged, never)
                if rank < never:
                    heapq.heappush(agenda, rank << 32 | previous)
        return [part for part in parts if part]

    def surface(self, ids: list[int]) -> str:
        """The text that ids stand for, before the blank added to the front of a text is taken off."""
        if self.byte_of.keys().isdisjoint(ids):
            return "".join([self.pieces[i] for i in ids]).replace(SPACE, " ")
        out, pending = [], bytearray()
        for i in ids:
            if i in self.byte_of:
                pending.append(self.byte_of[i])
                continue
            if pending:
                out.append(pending.decode(errors="replace"))
                pending.clear()
            out.append(self.pieces[i].replace(SPACE, " "))
        return "".join(out) + pending.decode(errors="replace")

    def decode(self, ids: list[int]) -> str:
        return self.surface(ids).removeprefix(" ")

    def encode(self, text: str) -> list[int]:
        return [i for s in self.cut(text) for i in self.merge(s)]

    def cut(self, text: str) -> list[str]:
        return self.segment.findall(SPACE + text.replace(" ", SPACE)) if text else []

    def learn(self, segments: set[str]) -> None:
        """Encode new segments, compare them with the library's ids and remember them."""
        new = list(segments)
        # A line break in front keeps the library from adding a blank to the segment itself.
        theirs = self.library.encode(["\n" + s.replace(SPACE, " ") for s in new], num_threads=1)
        for s, checked in zip(new, theirs, strict=True):
            ids = self.merge(s)
            if ids != checked[self.fence :]:
                raise ValueError(f"ids of {s!r} differ from the library's: {ids}, {checked[self.fence:]}")
            self.ids_of[s] = ",".join(map(str, ids))
            if (surface := self.surface(ids)) != s.replace(SPACE, " "):
                self.changed[s] = surface

    def encode_batch(self, texts: list[str]) -> list[tuple[str, str]]:
        """For each text, its ids as decimal numbers joined by commas, and the text decoded from them."""
        out = []
        for start in range(0, len(texts), 50):
            cut = [self.cut(t) for t in texts[start : start + 50]]
            wanted = set().union(*cut)
            if len(self.ids_of) + len(wanted) > REMEMBERED:
                self.ids_of, self.changed = {}, {}
            if new := wanted.difference(self.ids_of):
                self.learn(new)
            ids = self.ids_of.__getitem__
            for segments in cut:
                joined = ",".join(map(ids, segments))
                if self.changed:
                    segments = [self.changed.get(s, s) for s in segments]
                out.append((joined, "".join(segments).replace(SPACE, " ").removeprefix(" ")))
        return out


def _codec(model: bytes) -> PieceCodec:
    """The worker's codec for ``model``, kept between tasks so that its memory of segments lasts."""
    name = f"carestar_codec_{hashlib.sha256(model).hexdigest()}"
    if name not in sys.modules:
        holder = ModuleType(name)
        holder.codec = PieceCodec(model)
        sys.modules[name] = holder
    return sys.modules[name].codec


def encode_documents(docs: DataFrame, model_path: str, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Each text's piece ids and what they decode to: one row per row of ``docs``, no shuffle.

    ``ids`` is an array of ids, ``decoded`` the text decoded from them. A null text counts as empty
    and has no ids. The model file is read once, by the driver program.
    """
    encoded = _encoded(docs, model_path, id_col, text_col, digests=False)
    return encoded.selectExpr(f"`{id_col}`", "cast(split(nullif(ids, ''), ',') as array<int>) AS ids", "decoded").fillna(
        {"decoded": ""}
    )


def encode_digests(docs: DataFrame, model_path: str, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """As ``encode_documents``, reduced to the number of ids and SHA-256 digests of ids and decoded text."""
    return _encoded(docs, model_path, id_col, text_col, digests=True)


def _encoded(docs: DataFrame, model_path: str, id_col: str, text_col: str, digests: bool) -> DataFrame:
    with open(model_path, "rb") as file:
        model = docs.sparkSession.sparkContext.broadcast(file.read())

    def encode(texts: pa.Array) -> dict[str, list]:
        coded = _codec(model.value).encode_batch(texts.to_pylist())
        if not digests:
            return {"ids": [ids for ids, _ in coded], "decoded": [text for _, text in coded]}
        return {
            "n_tokens": [ids.count(",") + 1 if ids else 0 for ids, _ in coded],
            "ids_sha256": [hashlib.sha256(ids.encode()).hexdigest() for ids, _ in coded],
            "decoded_sha256": [hashlib.sha256(text.encode()).hexdigest() for _, text in coded],
        }

    fields = "n_tokens long, ids_sha256 string, decoded_sha256 string" if digests else "ids string, decoded string"
    return map_texts(docs, encode, fields, id_col, text_col)


def piece_codec_job(spark: SparkSession, folder: str, tokenizers: str | None = None) -> DataFrame:
    """Token counts and digests for every text of ``documents`` under ``folder``.

    ``tokenizers`` is the folder of vocabulary files; by default the one TOKENIZER_DIR names.
    """
    tokenizers = tokenizers or os.environ["TOKENIZER_DIR"]
    return encode_digests(spark.read.parquet(f"{folder}/documents.parquet"), f"{tokenizers}/piece_bpe_32k.model")

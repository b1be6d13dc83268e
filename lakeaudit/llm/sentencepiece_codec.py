"""Encoding and decoding texts with a SentencePiece model through the tokenizers library."""

from __future__ import annotations

import functools
import re
from array import array
from collections.abc import Iterator
from itertools import chain
from sys import getsizeof

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor, sentencepiece_model_pb2
from tokenizers import Tokenizer, models, normalizers

MARK = "▁"
WORD = re.compile(f"{MARK}*[^{MARK}]+|{MARK}+")

# Numbers that SentencePiece's model format gives to model and piece types.
UNIGRAM, BPE = 1, 2
NORMAL, UNKNOWN, CONTROL, USER_DEFINED, BYTE = 1, 2, 3, 4, 6

# Bytes that a dictionary takes for an entry at most, besides key and value, also while it grows.
ENTRY = 150


def _merges(pieces: list) -> list[tuple[str, str]]:
    """The merge rules behind a BPE model's pieces, best first: every split into two known pieces."""
    known = {p.piece for p in pieces if p.type in (NORMAL, USER_DEFINED)}
    splits = [(-p.score, p.piece[:i], p.piece[i:]) for p in pieces if p.type == NORMAL for i in range(1, len(p.piece))]
    return [(a, b) for _, a, b in sorted((s for s in splits if s[1] in known and s[2] in known), key=lambda s: s[0])]


class Codec:
    """The ids of a SentencePiece model (unigram or BPE, given as the file's bytes).

    The tokenizers library does the encoding. Unless a piece of the model
    reaches from one word into the next, words are encoded apart, each
    different word once, as texts repeat most of theirs. SentencePiece encodes
    each new word as well, and its ids count where the two differ. Words and
    their ids are remembered up to ``memory`` bytes.
    """

    def __init__(self, model: bytes, memory: int = 100_000_000):
        proto = sentencepiece_model_pb2.ModelProto.FromString(model)
        pieces, trainer, self.rules = list(proto.pieces), proto.trainer_spec, proto.normalizer_spec
        if trainer.treat_whitespace_as_suffix or not self.rules.escape_whitespaces:
            raise ValueError("only models that mark white space before a word are supported")
        self.unknown = unknown = next(i for i, p in enumerate(pieces) if p.type == UNKNOWN)
        if trainer.model_type == UNIGRAM:
            core = models.Unigram([(p.piece, p.score) for p in pieces], unknown, byte_fallback=trainer.byte_fallback)
        elif trainer.model_type == BPE:
            core = models.BPE({p.piece: i for i, p in enumerate(pieces)}, _merges(pieces), fuse_unk=True,
                              unk_token=pieces[unknown].piece, byte_fallback=trainer.byte_fallback)
        else:
            raise ValueError(f"unsupported SentencePiece model type {trainer.model_type}")
        self.tokenizer = Tokenizer(core)
        self.characters = self.rules.precompiled_charsmap and normalizers.Precompiled(self.rules.precompiled_charsmap)
        self.by_word = not any(re.search(f"[^{MARK}]{MARK}", p.piece) for p in pieces)
        special = {UNKNOWN: trainer.unk_surface.encode(), CONTROL: b""}
        self.surfaces = [special[p.type] if p.type in special else bytes([int(p.piece[3:-1], 16)]) if p.type == BYTE
                         else p.piece.replace(MARK, " ").encode() for p in pieces]
        # Words are normalised already when SentencePiece gets them.
        plain = sentencepiece_model_pb2.ModelProto.FromString(model)
        plain.normalizer_spec.precompiled_charsmap = b""
        plain.normalizer_spec.add_dummy_prefix = plain.normalizer_spec.remove_extra_whitespaces = False
        self.original = SentencePieceProcessor(model_proto=plain.SerializeToString())
        self.known: dict[str, bytes] = {}
        self.memory = memory

    def normalise(self, text: str) -> str:
        if self.characters:
            text = self.characters.normalize_str(text)
        if self.rules.remove_extra_whitespaces:
            text = re.sub(" {2,}", " ", text.strip(" "))
        return (MARK if text and self.rules.add_dummy_prefix else "") + text.replace(" ", MARK)

    def encode(self, texts: list[str]) -> tuple[list[np.ndarray], list[bool]]:
        """The ids of each text, and whether both libraries agree on all its words.

        The tokenizers library spreads the new words over its threads.
        """
        words = [WORD.findall(t) if self.by_word else [t] for t in map(self.normalise, texts)]
        new = list(set(chain.from_iterable(words)).difference(self.known))
        found = [e.ids for e in self.tokenizer.encode_batch_fast(new, add_special_tokens=False)]
        expected = self.original.encode(new)
        fresh = {word: array("i", ids).tobytes() for word, ids in zip(new, expected)}
        different = set() if found == expected else {w for w, ids, right in zip(new, found, expected) if ids != right}
        size = sum(map(getsizeof, fresh)) + sum(map(getsizeof, fresh.values())) + ENTRY * len(fresh)
        if size <= self.memory:
            self.memory -= size
            # Words on which the libraries differ are looked up anew each time, to be counted.
            self.known.update({w: fresh[w] for w in fresh.keys() - different} if different else fresh)
        known = self.known.get
        ids = [np.frombuffer(b"".join([known(w) or fresh[w] for w in text]), dtype=np.int32) for text in words]
        return ids, [different.isdisjoint(text) for text in words] if different else [True] * len(texts)

    def decode(self, ids: np.ndarray) -> str:
        """The text of some ids; numbers that the model does not have count as its unknown piece."""
        ids = np.where((ids >= 0) & (ids < len(self.surfaces)), ids, self.unknown)
        text = b"".join(map(self.surfaces.__getitem__, ids.tolist())).decode("utf-8", errors="replace")
        return text[1:] if self.rules.add_dummy_prefix and text.startswith(" ") else text


@functools.lru_cache(maxsize=2)
def _loaded(model: bytes) -> tuple[Codec, SentencePieceProcessor]:
    return Codec(model), SentencePieceProcessor(model_proto=model)


def encode_documents(docs: DataFrame, model: bytes, checked: int = 2, rows: int = 256) -> DataFrame:
    """``(doc_id, ids, n_tokens, exact, parity)`` for every row of ``docs`` (doc_id, text).

    ``ids`` are the model's piece ids for the whole text, ``exact`` tells
    whether decoding them gives the very same text, and ``parity`` whether the
    rebuilt tokenizer found the ids that SentencePiece finds. Where it did not,
    ``ids`` are those of SentencePiece. A null text has null in all four, an
    empty one no ids. Repeated rows are encoded each.

    Texts are encoded and handed back ``rows`` at a time, which bounds the
    memory in use. SentencePiece itself also encodes each new word, and the
    first ``checked`` of these texts as a whole, or all of them if the model
    changes characters or white space.
    """
    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        codec, original = _loaded(model)
        compared = rows if codec.characters or codec.rules.remove_extra_whitespaces else checked
        for part in (batch.slice(start, rows) for batch in batches for start in range(0, len(batch), rows)):
            texts = part.column("text").to_pylist()
            found, parity = codec.encode([t or "" for t in texts])
            for i, text in enumerate(texts[:compared]):
                expected = original.encode(text or "")
                if expected != found[i].tolist():
                    found[i], parity[i] = np.array(expected, np.int32), False
            known = [None if t is None else (ids, len(ids), codec.decode(ids) == t, same)
                     for t, ids, same in zip(texts, found, parity)]
            ids, sizes, exact, parity = zip(*[k or (None,) * 4 for k in known])
            yield pa.RecordBatch.from_arrays(
                [part.column("doc_id"), pa.array(ids, pa.list_(pa.int32())), pa.array(sizes, pa.int32()),
                 pa.array(exact, pa.bool_()), pa.array(parity, pa.bool_())],
                names=["doc_id", "ids", "n_tokens", "exact", "parity"])

    kind = dict(docs.dtypes)["doc_id"]
    return docs.select("doc_id", "text").mapInArrow(
        encode, f"doc_id {kind}, ids array<int>, n_tokens int, exact boolean, parity boolean")


def decode_documents(encoded: DataFrame, model: bytes, rows: int = 256) -> DataFrame:
    """``(doc_id, text)`` for every row of ``encoded`` (doc_id, ids).

    Null ids give a null text, and no ids an empty one. A null within the ids,
    or a number that the model does not have, stands for its unknown piece.
    """
    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        codec, _ = _loaded(model)
        for part in (batch.slice(start, rows) for batch in batches for start in range(0, len(batch), rows)):
            lists = (ids.values for ids in part.column("ids"))
            texts = [None if ids is None else codec.decode(ids.fill_null(-1).to_numpy(zero_copy_only=False)) for ids in lists]
            yield pa.RecordBatch.from_arrays([part.column("doc_id"), pa.array(texts, pa.string())], names=["doc_id", "text"])

    kind = dict(encoded.dtypes)["doc_id"]
    return encoded.select("doc_id", F.col("ids").cast("array<int>").alias("ids")).mapInArrow(decode, f"doc_id {kind}, text string")

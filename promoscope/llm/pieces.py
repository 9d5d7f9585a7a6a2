"""SentencePiece encoding that keeps the source position of every piece.

A text is normalised by longest-prefix matches in the model's compiled character
map, which records the source byte of each match.  ``encode_texts`` returns the
piece ids and, for each piece, where it ends in the bytes of the original text; a
piece starts where the one before it ends, so the spans tile the whole text.

Most models for large corpora have no piece that runs from one word into the next.
Then every word of the normalised text, with the spaces before it, is encoded on its
own and remembered, which gives the same pieces much faster.  Texts of other models go
through the sentencepiece library's own normalisation and offsets.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from functools import lru_cache
from itertools import chain

import numpy as np
import pyarrow as pa
import sentencepiece
from pyspark import SparkFiles
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from sentencepiece import sentencepiece_model_pb2

from promoscope.llm.character_map import CharacterMap, single_spaces, unpack

SPACE = "▁"     # how pieces write a space
KEPT_WORDS = 500_000
_WORD = re.compile(" *[^ ]+| +")


def _words(text: str) -> list[str]:
    """The words of a text, each with the spaces before it; together they are the text after one space."""
    return _WORD.findall(" " + text.replace(SPACE, " "))


class Encoder:
    """One worker's model and its remembered words."""

    def __init__(self, model: bytes):
        self.model = sentencepiece.SentencePieceProcessor(model_proto=model)
        spec = sentencepiece_model_pb2.ModelProto.FromString(model)
        rule = spec.normalizer_spec
        inner = (piece.piece.lstrip(SPACE) for piece in spec.pieces)
        self.by_word = (rule.add_dummy_prefix and rule.escape_whitespaces and not spec.trainer_spec.treat_whitespace_as_suffix
                        and spec.trainer_spec.model_type == spec.trainer_spec.BPE
                        and not any(SPACE in text for text in inner)
                        and not any(piece.type == piece.USER_DEFINED for piece in spec.pieces))
        self.decode = self.model.decode
        self.single_spaces = rule.remove_extra_whitespaces
        self.map = CharacterMap(unpack(rule.precompiled_charsmap)) if rule.precompiled_charsmap else None
        if self.by_word and (self.map or self.single_spaces):
            # words are normalised before they reach the model
            rule.precompiled_charsmap, rule.remove_extra_whitespaces = b"", False
            self.model = sentencepiece.SentencePieceProcessor(model_proto=spec.SerializeToString())
        self.end = self.model.eos_id()
        sizes = np.array([1 if self.model.is_byte(i) else len(self.model.id_to_piece(i).replace(SPACE, " ").encode())
                          for i in range(len(self.model))], dtype=np.int64)
        self.sizes = sizes
        self.forget()

    def forget(self) -> None:
        # a single space is the one word that the model can't be given without its first space
        self.codes = {" ": 0}
        self.ids = np.array([self.model.piece_to_id(SPACE)], dtype=np.int32)
        self.starts = np.array([0, 1])

    def normalise(self, text: str) -> tuple[str, np.ndarray | None]:
        """The text that words are taken from, and the source byte of each of its bytes and its end (None: the same)."""
        if not self.by_word or not (self.map or self.single_spaces):
            return text, None
        text, sources = self.map.apply(text) if self.map else (text, np.arange(len(text.encode()) + 1))
        if self.single_spaces:
            text, sources = single_spaces(text, sources)
            text = text.rstrip(" " + SPACE)
        return text, sources

    def learn(self, texts: list[str]) -> None:
        """Encode the new words of some normalised texts and remember their ids."""
        if not self.by_word:
            return
        if len(self.codes) > KEPT_WORDS:
            self.forget()
        words = {w for text in texts if text for w in _words(text)}
        new = [w for w in words if w not in self.codes]
        if not new:
            return
        # the model puts one space before every text, so a word goes in without its first
        found = self.model.encode([w[1:] for w in new], num_threads=1)
        self.codes.update(zip(new, range(len(self.codes), len(self.codes) + len(new))))
        self.ids = np.concatenate([self.ids, np.fromiter(chain.from_iterable(found), dtype=np.int32)])
        self.starts = np.concatenate([self.starts, self.starts[-1] + np.cumsum([len(x) for x in found])])

    def encode(self, text: str, sources: np.ndarray | None, size: int) -> tuple[np.ndarray, np.ndarray]:
        """Piece ids with the end id, and the byte of the source, of ``size`` bytes, where each piece ends.

        Takes what ``normalise`` gives.  The text has been through ``learn`` since the last one that wasn't."""
        if not text:
            ids, ends = np.zeros(0, dtype=np.int32), np.zeros(0, dtype=np.int64)
        elif self.by_word:
            words = _words(text)
            codes = np.fromiter(map(self.codes.__getitem__, words), dtype=np.int64, count=len(words))
            lengths = self.starts[codes + 1] - self.starts[codes]
            first = np.cumsum(lengths) - lengths
            ids = self.ids[np.arange(lengths.sum()) + np.repeat(self.starts[codes] - first, lengths)]
            ends = np.cumsum(self.sizes[ids]) - 1       # without the space that the model puts first
            if SPACE in text:
                ends = _source_bytes(text)[ends]
            if sources is not None:
                ends = sources[ends]
        else:
            found = self.model.encode_as_offset_mapping(text)
            ids = np.array(found["ids"], dtype=np.int32)
            at = np.cumsum([0, *(len(c.encode()) for c in text)])
            ends = at[[end for _, end in found["offsets"]]]
        return np.append(ids, np.int32(self.end)), np.append(ends, size)


def _source_bytes(text: str) -> np.ndarray:
    """Byte of the text for each byte of the text with one-byte spaces for ``SPACE``."""
    return np.concatenate([[0], *(np.array([at]) if c == SPACE else np.arange(at - len(c.encode()) + 1, at + 1)
                                  for c, at in zip(text, np.cumsum([len(c.encode()) for c in text])))])


@lru_cache(maxsize=1)
def _encoder(name: str) -> Encoder:
    with open(SparkFiles.get(name), "rb") as file:
        return Encoder(file.read())


def encode_texts(docs: DataFrame, model_path: str, decode: bool = True) -> DataFrame:
    """Encode every text with a SentencePiece model, adding only its end id.

    ``docs`` has doc_id and text.  Returns one row per input row: doc_id, ids,
    ends (byte of the UTF-8 text where each piece ends; the pieces of one
    character that the model spells in bytes each end at a byte of their own; of the
    pieces of one replacement, the last has all that was replaced) and
    decoded, the text that the model's own decoder makes of the ids (null unless
    ``decode``).  Null texts are encoded as empty ones.  Other columns are left out.
    """
    docs.sparkSession.sparkContext.addFile(model_path)
    name = model_path.rstrip("/").rpartition("/")[2]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = _encoder(name)
        for batch in batches:
            for at in range(0, batch.num_rows, 256):
                part = batch.slice(at, 256)
                texts = part.column("text").fill_null("").to_pylist()
                normal = [encoder.normalise(t) for t in texts]
                encoder.learn([t for t, _ in normal])
                found = [encoder.encode(*n, len(t.encode())) for n, t in zip(normal, texts)]
                offsets = pa.array(np.cumsum([0, *(len(ids) for ids, _ in found)]), pa.int32())
                decoded = [encoder.decode(ids.tolist()) if decode else None for ids, _ in found]
                yield pa.RecordBatch.from_arrays(
                    [part.column("doc_id"),
                     pa.ListArray.from_arrays(offsets, pa.array(np.concatenate([i for i, _ in found]), pa.int32())),
                     pa.ListArray.from_arrays(offsets, pa.array(np.concatenate([e for _, e in found]), pa.int32())),
                     pa.array(decoded, pa.string())], ["doc_id", "ids", "ends", "decoded"])

    return (docs.select("doc_id", F.col("text").cast("string").alias("text"))
            .mapInArrow(run, "doc_id long, ids array<int>, ends array<int>, decoded string"))

"""SentencePiece encoding that keeps each piece's place in the original text, and decoding.

The text is normalised first: the longest prefix that the model's compiled
character map holds is replaced, white space is squeezed and marked as the model
asks, and every step records which source bytes its result stands for.  The
normalised text is then cut into pieces, whose ends are carried back through
these records to bytes of the original text.
"""

from __future__ import annotations

import functools
import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor
from sentencepiece.sentencepiece_model_pb2 import ModelProto, NormalizerSpec

from episcope.llm.common import table
from episcope.llm.tokens import tokenizer_path

MODEL = "piece_bpe_32k.model"
#: The mark that stands for a space in pieces.
MARK = "▁".encode()
#: Spaces that a model which removes extra ones doesn't keep, but for the first of a run within the text.
SPACES = re.compile(rb"^ +|  +")
#: Texts whose pieces a task holds at a time.
TEXTS = 256


def in_parts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The same rows, few at a time, since ids take more room than their text."""
    for batch in batches:
        for start in range(0, batch.num_rows, TEXTS):
            yield batch.slice(start, TEXTS)


class Edit:
    """One rewriting step: source ranges that were replaced, and how long their replacements are."""

    def __init__(self, starts: np.ndarray, ends: np.ndarray, lengths: np.ndarray, prefix: int = 0) -> None:
        self.starts, self.ends, self.prefix = starts, ends, prefix
        grown = np.cumsum(lengths - (ends - starts))
        self.new_starts = starts + prefix + grown - (lengths - (ends - starts))
        self.new_ends = self.new_starts + lengths

    def source(self, points: np.ndarray) -> np.ndarray:
        """Where positions in the new text lie in the old one; inside a replacement, its beginning."""
        k = np.searchsorted(self.new_starts, points, side="right") - 1
        if not len(self.starts):
            return np.maximum(points - self.prefix, 0)
        after = self.ends[k] + points - self.new_ends[k]
        within = np.where(points < self.new_ends[k], self.starts[k], after)
        return np.where(k < 0, np.maximum(points - self.prefix, 0), within)


def replaced(text: bytes, found: list[tuple[int, int, bytes]]) -> tuple[bytes, Edit]:
    """``text`` with the ranges (start, end) of ``found`` replaced, and the record of it."""
    parts, at = [], 0
    for start, end, new in found:
        parts += [text[at:start], new]
        at = end
    starts, ends = (np.array([f[i] for f in found], np.int64) for i in (0, 1))
    return b"".join([*parts, text[at:]]), Edit(starts, ends, np.array([len(f[2]) for f in found], np.int64))


class CharacterMap:
    """The compiled map of a model: a double-array trie over UTF-8 prefixes, and their replacements.

    Its bytes are the trie's length, the trie as 32-bit units, and the
    replacements, each ended by a zero byte.  A unit holds a label (lowest 8
    bits), a leaf flag (bit 8) and the offset to its children (from bit 10, in
    steps of 256 if bit 9 is set); the unit of a leaf holds a replacement's place.
    """

    def __init__(self, compiled: bytes) -> None:
        size = int.from_bytes(compiled[:4], "little")
        self.units = np.frombuffer(compiled, "<u4", size // 4, 4).tolist() if compiled else []
        self.texts = compiled[4 + size:]
        self.leads: dict[str, bool] = {}

    def longest(self, text: bytes, start: int) -> tuple[int, bytes] | None:
        """End and replacement of the longest prefix at ``start`` that the map holds."""
        best, node = None, self._children(0)
        for at in range(start, len(text)):
            node ^= text[at]
            if node >= len(self.units) or self.units[node] & 0x800000FF != text[at]:
                break
            leaf, node = self.units[node] >> 8 & 1, node ^ self._children(node)
            if leaf:
                best = at + 1, self.units[node] & 0x7FFFFFFF
        return best and (best[0], self.texts[best[1]:self.texts.index(0, best[1])])

    def _children(self, node: int) -> int:
        unit = self.units[node]
        return unit >> 10 << (unit >> 6 & 8)

    def _leads(self, letter: str) -> bool:
        """Whether any prefix in the map begins with this character."""
        node = self._children(0)
        for byte in letter.encode():
            node ^= byte
            if node >= len(self.units) or self.units[node] & 0x800000FF != byte:
                return False
            node ^= self._children(node)
        return True

    def apply(self, text: bytes) -> tuple[bytes, Edit]:
        """Replace, from the left, the longest prefix that the map holds, else keep one character."""
        letters = set(text.decode()) if self.units else set()
        self.leads.update((x, self._leads(x)) for x in letters - self.leads.keys())
        found, at = [], 0
        if wanted := sorted(x for x in letters if self.leads[x]):
            for match in re.finditer(b"|".join(re.escape(x.encode()) for x in wanted), text):
                if match.start() >= at and (hit := self.longest(text, match.start())):
                    at = hit[0]
                    found.append((match.start(), *hit))
        return replaced(text, found)


class Normalizer:
    """Normalisation as a model's settings ask for it, with the way back to the source."""

    def __init__(self, spec: NormalizerSpec) -> None:
        self.spec, self.map = spec, CharacterMap(spec.precompiled_charsmap)

    def __call__(self, text: bytes) -> tuple[bytes, list[Edit]]:
        """The normalised text, and the steps that led to it."""
        text, mapped = self.map.apply(text)
        steps = [mapped]
        if self.spec.remove_extra_whitespaces:
            ends = " " + (MARK.decode() if self.spec.escape_whitespaces else "")
            last = len(text.decode().rstrip(ends).encode())
            text, squeezed = replaced(text[:last], [(m.start() + (m.start() > 0), m.end(), b"")
                                                    for m in SPACES.finditer(text, 0, last)])
            steps.append(squeezed)
        if text:
            mark = MARK if self.spec.escape_whitespaces else b" "
            spaces = np.flatnonzero(np.frombuffer(text, np.uint8) == 32)
            prefix = mark if self.spec.add_dummy_prefix else b""
            text = prefix + text.replace(b" ", mark)
            steps.append(Edit(spaces, spaces + 1, np.full(len(spaces), len(mark)), len(prefix)))
        return text, steps


class PieceEncoder:
    """A model's pieces over text that `Normalizer` has prepared."""

    def __init__(self, path: str) -> None:
        with open(path, "rb") as file:
            model = ModelProto.FromString(file.read())
        if not model.trainer_spec.byte_fallback or model.trainer_spec.treat_whitespace_as_suffix:
            raise ValueError(f"{path}: only models with byte fallback and leading space marks are supported")
        self.normalized = Normalizer(NormalizerSpec.FromString(model.normalizer_spec.SerializeToString()))
        byte = model.SentencePiece.BYTE
        self.lengths = np.array([1 if p.type == byte else len(p.piece.encode()) for p in model.pieces])
        self.decode = SentencePieceProcessor(model_proto=model.SerializeToString()).decode
        model.normalizer_spec.CopyFrom(NormalizerSpec(
            name="identity", add_dummy_prefix=False, remove_extra_whitespaces=False, escape_whitespaces=False))
        self.cut = SentencePieceProcessor(model_proto=model.SerializeToString())
        self.begin, self.end = self.cut.bos_id(), self.cut.eos_id()

    def encode(self, text: bytes) -> tuple[np.ndarray, np.ndarray]:
        """Ids with the begin and end id, and the bytes at which each piece begins, and the last ends."""
        plain, steps = self.normalized(text)
        ids = np.array(self.cut.encode(plain.decode(), num_threads=1), np.int64)
        points = np.concatenate([[0], np.cumsum(self.lengths[ids])])
        if points[-1] != len(plain):
            raise ValueError("the pieces don't cover the normalised text")
        for step in reversed(steps):
            points = step.source(points)
        return (np.concatenate([[self.begin], ids, [self.end]]).astype("<u4"),
                np.concatenate([points[:1], points, points[-1:]]).astype("<u8"))


@functools.lru_cache(maxsize=2)
def encoder(path: str) -> PieceEncoder:
    """The encoder of a model file, loaded once per Python worker."""
    return PieceEncoder(path)


def encode_pieces(docs: DataFrame, tokenizer_dir: str | None = None, model: str = MODEL) -> DataFrame:
    """``doc_id``, ``ids`` and ``bounds`` of every row's whole text.

    ``ids`` holds packed little-endian 32-bit ids with the begin and end id, as
    the model's own library gives them; ``bounds`` packed 64-bit byte positions in
    the original UTF-8 text, one more than ids: piece i stands for the bytes from
    bounds[i] up to bounds[i + 1].  Null text is empty and has just the begin and
    end id.  Repeated rows, and rows without a doc_id, are encoded like all others;
    further columns are left out.
    """

    def encoded(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode = encoder(tokenizer_path(tokenizer_dir, model)).encode
        for batch in in_parts(batches):
            ids, bounds = [], []
            for text in batch.column(1):
                own, at = encode(text.as_buffer().to_pybytes())
                ids.append(own.tobytes())
                bounds.append(at.tobytes())
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(ids, pa.binary()), pa.array(bounds, pa.binary())],
                                             names=["doc_id", "ids", "bounds"])

    return (docs.select(F.col("doc_id").cast("long"), F.coalesce("text", F.lit("")).cast("binary").alias("text"))
            .mapInArrow(encoded, "doc_id long, ids binary, bounds binary"))


def decode_pieces(encoded: DataFrame, tokenizer_dir: str | None = None, model: str = MODEL) -> DataFrame:
    """``doc_id``, ``ids`` and the ``text`` that the ids stand for."""

    def decoded(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        decode = encoder(tokenizer_path(tokenizer_dir, model)).decode
        for batch in in_parts(batches):
            texts = [decode(np.frombuffer(ids.as_buffer(), "<u4").tolist()) for ids in batch.column(1)]
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(texts, pa.string())], names=["doc_id", "ids", "text"])

    return encoded.select("doc_id", "ids").mapInArrow(decoded, "doc_id long, ids binary, text string")


def encoded_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Number and digest of each document's piece ids, and the digest of the text decoded from them."""
    return decode_pieces(encode_pieces(table(spark, folder, "documents"))).select(
        "doc_id", (F.octet_length("ids") / 4).cast("long").alias("n_tokens"),
        F.sha2("ids", 256).alias("ids_sha256"), F.sha2("text", 256).alias("decoded_sha256"))

"""Assembly of conversations into token sequences with a loss mask.

Roles and texts are encoded separately and joined by reserved ids that no text
can produce.  The loss mask comes from a prefix sum over the ends of the parts
to learn.  Control strings that occur inside a text are escaped, so the
sequence also reads back unambiguously as plain text.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from episcope.llm.tokens import byte_bpe, ordinary_ids

#: Reserved ids behind the vocabulary, and their form in plain text.
CONTROL = {50256: "<|turn|>", 50257: "<|text|>", 50258: "<|end|>"}
TURN, TEXT, END = CONTROL
#: Control strings of this template and of other common ones: first character, then the rest.
STRINGS = ("<|turn|>", "<|text|>", "<|end|>", "<|im_start|>", "<|im_end|>", "<|endoftext|>", "<s>", "</s>",
           "[INST]", "[/INST]")
_REST = "|".join(re.escape(string[1:]) for string in STRINGS)
_PLAIN = re.compile(rf"([<\[])(\\*)({_REST})")
_ESCAPED = re.compile(rf"([<\[])\\(\\*)({_REST})")


def escape(text: str) -> str:
    """Put one more backslash behind the first character of each control string."""
    return _PLAIN.sub(r"\1\\\2\3", text)


def unescape(text: str) -> str:
    """The text from which `escape` made ``text``."""
    return _ESCAPED.sub(r"\1\2\3", text)


def format_chats(turns: DataFrame, tokenizer_dir: str | None = None, learn: str = "assistant") -> DataFrame:
    """One row per conversation: ``conv_id``, ``input_ids`` and ``loss_mask``.

    ``turns`` has conv_id, turn, role and text.  Rows are put in the order of
    turn (null first), then role and text; repeated rows are turns of their own,
    and null role or text is empty.  A turn is TURN role TEXT text END; the mask
    is 1 on the texts of the role ``learn`` and 0 elsewhere.  Both columns hold
    packed values, little-endian 32-bit ids and single bytes.

    Encoding runs on the turns as they lie, before they are brought together,
    so a conversation's length only matters for the row it has to become.
    """

    def encoded(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            roles, texts = (batch.column(i).to_pylist() for i in (2, 3))
            packed = [[np.array(ordinary_ids(escape(s), tokenizer_dir), "<u4").tobytes() for s in column] for column in (roles, texts)]
            yield pa.RecordBatch.from_arrays([*batch.columns, *(pa.array(x, pa.binary()) for x in packed)],
                                             names=["conv_id", "turn", "role", "text", "role_ids", "text_ids"])

    def assembled(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids, masks = [], []
            for segments in batch.column(1).to_pylist():
                parts, ends = [], []
                for segment in segments:
                    role, text = (np.frombuffer(segment[k], "<u4") for k in ("role_ids", "text_ids"))
                    parts += [[TURN], role, [TEXT], text, [END]]
                    ends += [(len(role) + 2, 0), (len(text), segment["role"] == learn), (1, 0)]
                lengths, flags = np.array(ends, np.int64).T
                stops = np.cumsum(lengths)
                steps = np.zeros(stops[-1] + 1, np.int64)
                np.add.at(steps, stops - lengths, flags)
                np.add.at(steps, stops, -flags)
                ids.append(np.concatenate(parts).astype("<u4").tobytes())
                masks.append(np.cumsum(steps[:-1]).astype(np.uint8).tobytes())
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(ids, pa.binary()), pa.array(masks, pa.binary())],
                                             names=["conv_id", "input_ids", "loss_mask"])

    rows = turns.select(F.col("conv_id").cast("long"), F.col("turn").cast("long"),
                        *(F.coalesce(c, F.lit("")).alias(c) for c in ("role", "text")))
    segments = rows.mapInArrow(
        encoded, "conv_id long, turn long, role string, text string, role_ids binary, text_ids binary")
    together = segments.groupBy("conv_id").agg(F.array_sort(F.collect_list(
        F.struct("turn", "role", "text", "role_ids", "text_ids"))).alias("segments"))
    slim = together.select("conv_id", F.transform(
        "segments", lambda s: F.struct(s.role.alias("role"), s.role_ids.alias("role_ids"), s.text_ids.alias("text_ids")))
        .alias("segments"))
    return slim.mapInArrow(assembled, "conv_id long, input_ids binary, loss_mask binary")


def read_back(chats: DataFrame, tokenizer_dir: str | None = None) -> DataFrame:
    """What the sequences of `format_chats` say, from their ids and masks alone.

    Columns: conv_id, n_turns, turns_sha256 (role and text, each with a line
    end, per turn), loss_chars and loss_sha256 (the text under the mask) and
    formatted_chars (length of the sequence as plain text).
    """

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bpe = byte_bpe(tokenizer_dir)
        for batch in batches:
            rows = []
            for conv_id, ids, mask in zip(*(column.to_pylist() for column in batch.columns)):
                ids, mask = np.frombuffer(ids, "<u4"), np.frombuffer(mask, np.uint8)
                marks = np.flatnonzero(ids >= TURN)
                turns, learned, length = [], [], sum(len(CONTROL[int(ids[i])]) for i in marks)
                for start, middle, end in marks.reshape(-1, 3):
                    role, text = (bpe.decode(ids[a + 1:b].tolist()) for a, b in ((start, middle), (middle, end)))
                    turns.append(f"{unescape(role)}\n{unescape(text)}\n")
                    length += len(role) + len(text)
                    if (under := ids[middle + 1:end][mask[middle + 1:end] == 1]).size:
                        learned.append(unescape(bpe.decode(under.tolist())))
                whole = "".join(learned)
                rows.append({"conv_id": conv_id, "n_turns": len(turns), "turns_sha256": _sha256("".join(turns)),
                             "loss_chars": len(whole), "loss_sha256": _sha256(whole), "formatted_chars": length})
            yield pa.RecordBatch.from_pylist(rows, schema=pa.schema({
                "conv_id": pa.int64(), "n_turns": pa.int64(), "turns_sha256": pa.string(), "loss_chars": pa.int64(),
                "loss_sha256": pa.string(), "formatted_chars": pa.int64()}))

    return chats.select("conv_id", "input_ids", "loss_mask").mapInArrow(
        read, "conv_id long, n_turns long, turns_sha256 string, loss_chars long, loss_sha256 string, "
              "formatted_chars long")


def _sha256(text: str) -> str:
    return hashlib.sha256(text.encode()).hexdigest()

"""Chat transcripts as training text, assembled column by column.

Turns are formatted a batch at a time: the lengths of all segments give their offsets in
one preallocated buffer, into which headers and contents are copied by index arrays.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from staytrace.llm.words import utf8

START, MIDDLE, END = "<|im_start|>", "\n", "<|im_end|>\n"
#: Strings that steer a chat model; inside a text each gets a backslash after its first character.
CONTROL_STRINGS = ("<|im_start|>", "<|im_end|>", "<s>", "</s>", "[INST]", "[/INST]", "<<SYS>>", "<</SYS>>")
_REST = "|".join(c[1:].replace("|", r"\|").replace("[", r"\[").replace("]", r"\]") for c in CONTROL_STRINGS)
_ESCAPE, _UNESCAPE = rf"([<\[])(\\*(?:{_REST}))", rf"([<\[])\\(\\*(?:{_REST}))"
_TURN = "conv_id long, turn_no long, formatted string, loss_start int, loss_chars int"


def assemble(segments: list[pa.Array]) -> pa.Array:
    """Join string columns row by row into one column, through a single byte buffer."""
    parts = [utf8(segment) for segment in segments]
    lengths = np.stack([np.diff(offsets) for _, offsets in parts], axis=1)
    ends = np.cumsum(lengths.ravel())
    starts = (ends - lengths.ravel()).reshape(lengths.shape)
    buffer = np.empty(int(ends[-1]) if len(ends) else 0, np.uint8)
    for i, (data, offsets) in enumerate(parts):
        buffer[np.arange(len(data)) + np.repeat(starts[:, i] - offsets[:-1], lengths[:, i])] = data
    rows = np.append(starts[:, 0], len(buffer)).astype(np.int64)
    return pa.LargeStringArray.from_buffers(len(lengths), pa.py_buffer(rows), pa.py_buffer(buffer)).cast(pa.string())


def _format(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        role, text = (pc.replace_substring_regex(pc.fill_null(batch.column(name), ""), _ESCAPE, r"\1\\\2") for name in ("role", "text"))
        role = pc.replace_substring(pc.replace_substring(role, "%", "%25"), "\n", "%0A")
        fixed = [pa.array([s] * len(text), pa.string()) for s in (START, MIDDLE, END)]
        learnt = pc.equal(role, "assistant")
        yield pa.RecordBatch.from_arrays(
            [batch.column("conv_id"), batch.column("turn_no"), assemble([fixed[0], role, fixed[1], text, fixed[2]]),
             pc.add(pc.utf8_length(role), len(START) + len(MIDDLE)).cast(pa.int32()),
             pc.if_else(learnt, pc.utf8_length(text), 0).cast(pa.int32())],
            ["conv_id", "turn_no", "formatted", "loss_start", "loss_chars"])


def format_conversations(turns: DataFrame) -> DataFrame:
    """Format ``conv_id, turn, role, text`` rows; a conversation is its rows in order.

    Returns ``conv_id, turn_no, formatted, loss_start, loss_chars``: each turn's formatted text
    and the range of characters to learn, which is an assistant's text and nothing around
    it.  A conversation of any length is so never one value.  Rows come sorted by
    conversation and turn within a partition; a conversation lies in one partition.  Null
    roles and texts are empty; rows without ``conv_id`` are one conversation.  Turns that tie
    go by role and text, and repeated rows stay.  Other columns are ignored.
    """
    return (turns.select("conv_id", F.col("turn").cast("long").alias("turn_no"), "role", "text").repartition("conv_id")
            .sortWithinPartitions("conv_id", "turn_no", "role", "text").mapInArrow(_format, _TURN))


def unescape(texts: pa.Array) -> pa.Array:
    return pc.replace_substring_regex(texts, _UNESCAPE, r"\1\2")


def _digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Read formatted turns back and digest each conversation as its turns stream by."""
    names = ["conv_id", "n_turns", "turns_sha256", "loss_chars", "loss_sha256", "formatted_chars"]
    current, state = None, None

    def row() -> tuple:
        return current[0], state[0], state[1].hexdigest(), state[2], state[3].hexdigest(), state[4]
    for batch in batches:
        done = []
        formatted = batch.column("formatted").to_pylist()
        heads, bodies = zip(*(f[len(START):-len(END)].split(MIDDLE, 1) for f in formatted)) if formatted else ((), ())
        roles = unescape(pc.replace_substring(pc.replace_substring(pa.array(heads, pa.string()), "%0A", "\n"), "%25", "%")).to_pylist()
        texts = unescape(pa.array(bodies, pa.string())).to_pylist()
        learnt = unescape(pa.array([f[a:a + n] for f, a, n in zip(
            formatted, batch.column("loss_start").to_pylist(), batch.column("loss_chars").to_pylist())], pa.string())).to_pylist()
        for conv_id, whole, role, text, loss in zip(batch.column("conv_id").to_pylist(), formatted, roles, texts, learnt):
            if current != (conv_id,):
                if current:
                    done.append(row())
                current, state = (conv_id,), [0, hashlib.sha256(), 0, hashlib.sha256(), 0]
            state[0] += 1
            state[1].update(f"{role}\n{text}\n".encode())
            state[2] += len(loss)
            state[3].update(loss.encode())
            state[4] += len(whole)
        yield pa.RecordBatch.from_pylist([dict(zip(names, r)) for r in done], schema=_DIGEST)
    if current:
        yield pa.RecordBatch.from_pylist([dict(zip(names, row()))], schema=_DIGEST)


_DIGEST = pa.schema([("conv_id", pa.int64()), ("n_turns", pa.int64()), ("turns_sha256", pa.string()),
                     ("loss_chars", pa.int64()), ("loss_sha256", pa.string()), ("formatted_chars", pa.int64())])


def conversation_digests(formatted: DataFrame) -> DataFrame:
    """Per conversation, what its formatted turns say: counts and digests of the texts read back.

    ``formatted`` comes straight from :func:`format_conversations`, whose row order it uses.
    """
    return formatted.mapInArrow(_digest, "conv_id long, n_turns long, turns_sha256 string, loss_chars long, "
                                         "loss_sha256 string, formatted_chars long")

"""Format conversations as training text, with a mask of what a model learns to say.

Every turn becomes ``<|im_start|>role``, a line feed, the text, ``<|im_end|>`` and a line feed.
Control strings inside roles and texts, of this template and of other common ones, are escaped by a
backslash after their first character, so no text can open or close a turn; :func:`read_chats`
takes the escapes away again.  The loss spans cover the texts of the assistant, nothing else.

The text is assembled in columns: the lengths of all segments give the offsets in one output buffer,
and each kind of segment is copied there in a single scatter.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from stationflow.llm.words import bounded_batches, buffer

START, MIDDLE, END = "<|im_start|>", "\n", "<|im_end|>\n"

# Control strings that must not appear inside a text: this template's, then those of other chat models.
CONTROL = ["<|im_start|>", "<|im_end|>", "<|endoftext|>", "<s>", "</s>", "[INST]", "[/INST]", "<<SYS>>", "<</SYS>>"]
_REST = "|".join(re.escape(c[1:]) for c in CONTROL)
_ESCAPE = rf"([<\[])(\\*)({_REST})"
_UNESCAPE = rf"([<\[])\\(\\*)({_REST})"

FORMATTED = "conv_id bigint, n_turns bigint, formatted string, loss_spans array<struct<start: bigint, length: bigint>>"
DIGESTS = "conv_id bigint, n_turns bigint, turns_sha256 string, loss_chars bigint, loss_sha256 string, formatted_chars bigint"


def escape(texts: pa.Array) -> pa.Array:
    return pc.replace_substring_regex(texts, pattern=_ESCAPE, replacement=r"\1\\\2\3")


def unescape(text: str) -> str:
    return re.sub(_UNESCAPE, r"\1\2\3", text)


def _copy(out: np.ndarray, to: np.ndarray, data: np.ndarray, at: np.ndarray) -> None:
    """Copy every value of a column (bytes ``data``, offsets ``at``) to its offset in ``out``."""
    sizes = np.diff(at)
    out[np.repeat(to - at[:-1], sizes) + np.arange(len(data))] = data


def assemble(turns: pa.Table) -> pa.RecordBatch:
    """Format whole conversations; ``turns`` has conv_id, role and text, ordered by conversation and turn."""
    conv = turns.column("conv_id").to_numpy()
    role, role_at = buffer(escape(pc.fill_null(turns.column("role").combine_chunks(), "")))
    text, text_at = buffer(escape(pc.fill_null(turns.column("text").combine_chunks(), "")))
    fixed = [np.frombuffer(x.encode(), np.uint8) for x in (START, MIDDLE, END)]
    # segments of a turn: START, role, MIDDLE, text, END
    n = len(conv)
    lengths = np.stack([np.full(n, len(fixed[0])), np.diff(role_at), np.full(n, len(fixed[1])), np.diff(text_at), np.full(n, len(fixed[2]))], axis=1)
    at = np.concatenate(([0], np.cumsum(lengths.ravel())))
    starts = at[:-1].reshape(n, 5)
    out = np.empty(at[-1], dtype=np.uint8)
    for k, mark in zip((0, 2, 4), fixed):
        out[(starts[:, k, None] + np.arange(len(mark))).ravel()] = np.tile(mark, n)
    _copy(out, starts[:, 1], role, role_at)
    _copy(out, starts[:, 3], text, text_at)

    first = np.flatnonzero(np.concatenate(([True], conv[1:] != conv[:-1])))
    conv_at = np.append(starts[first, 0], at[-1])
    formatted = pa.LargeStringArray.from_buffers(len(first), pa.py_buffer(conv_at.astype(np.int64)), pa.py_buffer(out))
    learnt = pc.fill_null(pc.equal(turns.column("role"), "assistant"), False).combine_chunks().to_numpy(zero_copy_only=False)
    turn_conv = np.repeat(np.arange(len(first)), np.diff(np.append(first, n)))
    spans = pa.StructArray.from_arrays([pa.array(starts[learnt, 3] - conv_at[turn_conv[learnt]]), pa.array(lengths[learnt, 3])], ["start", "length"])
    span_at = np.concatenate(([0], np.cumsum(np.bincount(turn_conv[learnt], minlength=len(first)))))
    return pa.RecordBatch.from_arrays(
        [pa.array(conv[first]), pa.array(np.diff(np.append(first, n))), formatted.cast(pa.string()), pa.ListArray.from_arrays(pa.array(span_at, pa.int32()), spans)],
        ["conv_id", "n_turns", "formatted", "loss_spans"],
    )


def _whole_conversations(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.Table]:
    """Regroup sorted rows so that no conversation is cut; the open one waits for the next batch."""
    held: list[pa.RecordBatch] = []
    for batch in batches:
        if not batch.num_rows:
            continue
        conv = batch.column("conv_id").to_numpy(zero_copy_only=False)
        last = int(np.searchsorted(conv, conv[-1]))
        if last or (held and held[-1].column("conv_id")[-1].as_py() != conv[0]):
            whole = [*held, batch.slice(0, last)] if last else held
            held = []
            yield pa.Table.from_batches(whole)
        held.append(batch.slice(last))
    if held:
        yield pa.Table.from_batches(held)


def format_chats(turns: DataFrame) -> DataFrame:
    """One formatted text per conversation.

    ``turns`` needs conv_id (not null), turn, role and text; other columns are not read.  Turns are
    ordered by turn (null first), ties by role and text; repeated rows stay.  A null role or text
    counts as empty.  ``loss_spans`` are byte offsets in the UTF-8 form of ``formatted``.  Rows are
    dealt by conversation, and each task streams through its own in order; only one conversation,
    which becomes a single value anyway, must fit in memory."""
    bounded_batches(turns.sparkSession)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for whole in _whole_conversations(batches):
            yield assemble(whole)

    rows = turns.selectExpr("CAST(conv_id AS bigint) AS conv_id", "turn", "role", "text")
    ordered = rows.repartition("conv_id").sortWithinPartitions("conv_id", "turn", "role", "text")
    return ordered.select("conv_id", "role", "text").mapInArrow(run, FORMATTED)


_TURN = re.compile(f"{re.escape(START)}(.*?){re.escape(MIDDLE)}(.*?){re.escape(END)}", re.S)


def parse(formatted: str) -> list[tuple[str, str]]:
    """The (role, text) turns of a formatted conversation."""
    return [(unescape(role), unescape(text)) for role, text in _TURN.findall(formatted)]


def chat_digests(formatted: DataFrame) -> DataFrame:
    """Digests of turns and of the learnt text, taken from formatted conversations alone."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for conv_id, text, spans in zip(*(batch.column(c).to_pylist() for c in ("conv_id", "formatted", "loss_spans"))):
                turns, raw = parse(text), text.encode()
                learnt = [unescape(raw[s["start"] : s["start"] + s["length"]].decode()) for s in spans]
                every = "".join(f"{role}\n{said}\n" for role, said in turns)
                rows.append((conv_id, len(turns), hashlib.sha256(every.encode()).hexdigest(), sum(map(len, learnt)), hashlib.sha256("".join(learnt).encode()).hexdigest(), len(text)))
            names = ["conv_id", "n_turns", "turns_sha256", "loss_chars", "loss_sha256", "formatted_chars"]
            yield pa.RecordBatch.from_pylist([dict(zip(names, r)) for r in rows], schema=_DIGEST_SCHEMA)

    return formatted.mapInArrow(run, DIGESTS)


_DIGEST_SCHEMA = pa.schema(
    [("conv_id", pa.int64()), ("n_turns", pa.int64()), ("turns_sha256", pa.string()), ("loss_chars", pa.int64()), ("loss_sha256", pa.string()), ("formatted_chars", pa.int64())]
)

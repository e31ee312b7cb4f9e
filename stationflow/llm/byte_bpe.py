"""Byte-level BPE: encode whole texts to token ids by a local rank file, and decode ids to bytes."""

from __future__ import annotations

import base64
import os
import re
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from stationflow.llm.words import bounded_batches

# The split pattern that belongs to the rank files.
PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""

# Longer texts are encoded part by part.
PART_CHARS = 200_000

# The split pattern never runs from a visible character into white space, so a text can be cut there.
_SAFE = re.compile(r"(?<=[^\s\x1c-\x1f\x85])(?=[ \t\n\r\f\v])")

# White space as the split pattern knows it.  A stretch is one match, less its last character if a word follows.
_BLANKS = re.compile(r"[\t-\r \x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000]+")


def rank_file(name: str = "byte_bpe_multi_50k.tiktoken") -> str:
    """A rank file in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


# Takes a text as a single match.
WHOLE = r"(?s:.+)"


@lru_cache(maxsize=4)
def load_encoding(path: str, pattern: str = PATTERN):
    """The encoding of a rank file (one base64 token and its rank per line)."""
    import tiktoken

    with open(path, "rb") as lines:
        ranks = {base64.b64decode(token): int(rank) for token, rank in (line.split() for line in lines if line.strip())}
    return tiktoken.Encoding(os.path.basename(path), pat_str=pattern, mergeable_ranks=ranks, special_tokens={})


def parts(text: str, size: int = PART_CHARS) -> Iterator[str]:
    """Cut a long text near every ``size`` characters, only where a match of the pattern ends anyway."""
    begin = 0
    while len(text) - begin > size:
        cut = _SAFE.search(text, begin + size)
        if cut is None:
            break
        yield text[begin : cut.start()]
        begin = cut.start()
    yield text[begin:]


def long_blanks(text: str, size: int = PART_CHARS) -> Iterator[tuple[int, int]]:
    """Begin and end of every match of the split pattern that is white space of more than ``size`` characters."""
    for found in _BLANKS.finditer(text):
        end = found.end() - (found.end() < len(text))
        if end - found.start() > size:
            yield found.start(), end


def encode_text(path: str, text: str) -> np.ndarray:
    """Token ids of a whole text by a rank file; strings of special tokens are ordinary text.

    Very long white space is encoded as the single match it is, since the library's search for it would run out of
    stack."""
    encoding = load_encoding(path)
    if len(text) <= PART_CHARS:
        return np.array(encoding.encode_ordinary(text), dtype=np.uint32)
    ids, done = [], 0
    for begin, end in [*long_blanks(text), (len(text), len(text))]:
        ids += [encoding.encode_ordinary(part) for part in parts(text[done:begin])]
        ids.append(load_encoding(path, WHOLE).encode_ordinary(text[begin:end]) if begin < end else [])
        done = end
    return np.concatenate([np.array(x, dtype=np.uint32) for x in ids])


def encode_documents(docs: DataFrame, ranks: str | None = None) -> DataFrame:
    """(doc_id, n_tokens, ids) of every row, ids as little-endian unsigned 32-bit integers.

    ``docs`` needs doc_id and text; other columns are not read.  Every text is encoded whole; a null
    or empty one has no tokens.  The rank file must be readable at its path on every worker."""
    path = ranks or rank_file()
    bounded_batches(docs.sparkSession)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids = [encode_text(path, t or "") for t in batch.column("text").to_pylist()]
            held = pa.array([x.astype("<u4").tobytes() for x in ids], pa.binary())
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array([len(x) for x in ids], pa.int64()), held], ["doc_id", "n_tokens", "ids"])

    return docs.selectExpr("CAST(doc_id AS bigint) AS doc_id", "text").mapInArrow(run, "doc_id bigint, n_tokens bigint, ids binary")


def decode_documents(encoded: DataFrame, ranks: str | None = None) -> DataFrame:
    """Add ``decoded``, the raw bytes of each row's ids, to the output of :func:`encode_documents`."""
    path = ranks or rank_file()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoding = load_encoding(path)
        for batch in batches:
            raw = [encoding.decode_bytes(np.frombuffer(x, dtype="<u4").tolist()) for x in batch.column("ids").to_pylist()]
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(raw, pa.binary())], [*batch.schema.names, "decoded"])

    return encoded.mapInArrow(run, "doc_id bigint, n_tokens bigint, ids binary, decoded binary")


def encoding_digests(decoded: DataFrame) -> DataFrame:
    """Digests of ids and decoded bytes per document."""
    return decoded.selectExpr("doc_id", "n_tokens", "sha2(ids, 256) AS ids_sha256", "sha2(decoded, 256) AS decoded_sha256")

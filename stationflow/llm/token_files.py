"""Token ids of a corpus in flat binary files that can be mapped into memory.

A store is a folder with one row of ``shards`` (Parquet) per pair of files:

* ``<file>.ids``: the token ids of the shard's documents on end, unsigned little-endian integers of
  2 bytes where the vocabulary allows it, else 4;
* ``<file>.docs``: two arrays of 64-bit integers, the document ids and the documents' ends in tokens
  from the shard's begin.

Shards and the documents in them ascend by document id.  A shard's ``base`` is the number of tokens
in all shards before it, so base + end addresses the whole corpus.
"""

from __future__ import annotations

import os
import uuid
import zlib
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from stationflow.llm.words import bounded_batches, buffer, slices
from stationflow.session import qualified
from stationflow.sinks.storage import arrow_filesystem

SHARDS = "shard int, file string, n_docs bigint, n_tokens bigint, width int"
# Distinct words whose ids a worker remembers between batches.
REMEMBERED = 600_000


def vocabulary_file(name: str = "word_bpe_49k.json") -> str:
    """A vocabulary file in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def _apart(texts: pa.Array) -> pa.Array:
    """Texts with A-Z lower-cased and a space between each ASCII letter and punctuation after it.

    The tokenizer does the former itself and never puts both into one token, so the ids stay the same,
    while far fewer words are distinct."""
    data, at = buffer(texts)
    data = _LOWER[data]
    spaced = np.flatnonzero(_LETTER[data[:-1]] & _PUNCTUATION[data[1:]]) + 1
    out = np.insert(data, spaced, 32)
    return pa.LargeStringArray.from_buffers(len(texts), pa.py_buffer(at + np.searchsorted(spaced, at)), pa.py_buffer(out))


_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32
_LETTER = (np.arange(256) >= 97) & (np.arange(256) <= 122)
_PUNCTUATION = np.isin(np.arange(256), list(b"!\"#$%&'()*+,-./:;<=>?@[\\]^_`{|}~"))


class WordEncoder:
    """Encode texts word by word with a tokenizer that lower-cases and drops white space.

    Such a tokenizer never merges across white space, so the ids of a text are those of its words in
    turn.  Most words recur, so each distinct one is encoded once and looked up afterwards."""

    def __init__(self, path: str):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_file(path)
        self.tokenizer.encode_special_tokens = True  # their strings in a text are ordinary text
        self.width = 2 if self.tokenizer.get_vocab_size() <= 1 << 16 else 4
        self.known: dict[str, int] = {}
        self.ids = np.zeros(0, np.uint32)
        self.at = np.zeros(1, np.int64)

    def _learn(self, words: list[str]) -> None:
        found = [x.ids for x in self.tokenizer.encode_batch_fast(words, add_special_tokens=False)]
        sizes = np.fromiter(map(len, found), np.int64, len(found))
        self.known.update(zip(words, range(len(self.known), len(self.known) + len(words))))
        self.ids = np.concatenate([self.ids, np.fromiter((i for x in found for i in x), np.uint32, int(sizes.sum()))])
        self.at = np.concatenate([self.at, self.at[-1] + np.cumsum(sizes)])

    def encode(self, texts: pa.Array, end_id: int) -> tuple[np.ndarray, np.ndarray]:
        """All ids of the texts on end, each text closed by ``end_id``, and the number of ids per text."""
        if len(self.known) > REMEMBERED:
            self.known, self.ids, self.at = {}, np.zeros(0, np.uint32), np.zeros(1, np.int64)
        words = pc.ascii_split_whitespace(_apart(texts))
        first = words.offsets.to_numpy()
        coded = words.flatten().dictionary_encode()
        distinct = coded.dictionary.to_pylist()
        new = [w for w in distinct if w not in self.known]
        if new:
            self._learn(new)
        place = np.fromiter(map(self.known.__getitem__, distinct), np.int64, len(distinct))
        place = place[coded.indices.to_numpy()] if len(distinct) else place
        sizes = self.at[place + 1] - self.at[place]
        word_at = np.concatenate(([0], np.cumsum(sizes)))
        flat = self.ids[np.repeat(self.at[place] - word_at[:-1], sizes) + np.arange(word_at[-1])]
        ends = word_at[first - first[0]]
        return np.insert(flat, ends[1:], end_id), np.diff(ends) + 1


@lru_cache(maxsize=2)
def load_encoder(path: str) -> WordEncoder:
    return WordEncoder(path)


def write_token_files(docs: DataFrame, root: str, vocabulary: str | None = None, end_id: int = 1) -> DataFrame:
    """Encode all texts, write the store under ``root`` (a new folder) and return its shard table.

    ``docs`` needs doc_id (not null) and text; other columns are not read.  A null or empty text has
    the end id alone.  Rows that share a doc_id are ordered by text.  A task writes files under names
    of its own, and the shard table lists only those of tasks that succeeded, so a task that runs
    again does no harm."""
    spark = docs.sparkSession
    path, root = vocabulary or vocabulary_file(), qualified(spark, root)
    bounded_batches(spark)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        from pyspark import TaskContext

        encoder, name = load_encoder(path), f"tokens-{uuid.uuid4().hex}"
        fs, base = arrow_filesystem(root)
        ids, sizes, out = [], [], None
        for part in slices(batches):
            if out is None:
                fs.create_dir(base, recursive=True)
                out = fs.open_output_stream(f"{base}/{name}.ids")
            flat, n = encoder.encode(part.column("text"), end_id)
            out.write(flat.astype(f"<u{encoder.width}").tobytes())
            ids.append(part.column("doc_id").to_numpy(zero_copy_only=False))
            sizes.append(n)
        if out is None:
            return
        out.close()
        ends = np.cumsum(np.concatenate(sizes))
        with fs.open_output_stream(f"{base}/{name}.docs") as docs_out:
            docs_out.write(np.concatenate(ids).astype("<i8").tobytes() + ends.astype("<i8").tobytes())
        row = {"shard": TaskContext.get().partitionId(), "file": name, "n_docs": len(ends), "n_tokens": int(ends[-1]), "width": encoder.width}
        yield pa.RecordBatch.from_pylist([row], schema=pa.schema([("shard", pa.int32()), ("file", pa.string()), ("n_docs", pa.int64()), ("n_tokens", pa.int64()), ("width", pa.int32())]))

    ordered = docs.selectExpr("CAST(doc_id AS bigint) AS doc_id", "text").repartitionByRange("doc_id").sortWithinPartitions("doc_id", "text")
    ordered.mapInArrow(run, SHARDS).write.parquet(f"{root}/written")
    before = Window.orderBy("shard").rowsBetween(Window.unboundedPreceding, -1)
    shards = spark.read.schema(SHARDS).parquet(f"{root}/written").withColumn("base", F.coalesce(F.sum("n_tokens").over(before), F.lit(0)))
    shards.write.parquet(f"{root}/shards")
    return read_shards(spark, root)


def read_shards(spark: SparkSession, root: str) -> DataFrame:
    """The shard table of a store."""
    return spark.read.schema(f"{SHARDS}, base bigint").parquet(f"{root}/shards")


def _mapped(fs, path: str) -> pa.Buffer:
    """A file's bytes: mapped into memory on a file system that allows it, else read."""
    import pyarrow.fs as pafs

    with pa.memory_map(path) if isinstance(fs, pafs.LocalFileSystem) else fs.open_input_file(path) as f:
        return f.read_buffer()


def read_token_files(spark: SparkSession, root: str) -> DataFrame:
    """Documents of a store, one row each: doc_id, start (tokens of all documents before it), n_tokens and
    ids_crc32 (of its ids as little-endian unsigned 32-bit integers)."""
    root = qualified(spark, root)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        fs, base = arrow_filesystem(root)
        for row in (r for b in batches for r in b.to_pylist()):
            ids = np.frombuffer(_mapped(fs, f"{base}/{row['file']}.ids"), dtype=f"<u{row['width']}")
            doc_ids, ends = np.frombuffer(_mapped(fs, f"{base}/{row['file']}.docs"), dtype="<i8").reshape(2, -1)
            starts = np.concatenate(([0], ends[:-1]))
            for k in range(0, len(ends), 10_000):
                crcs = [zlib.crc32(ids[a:b].astype("<u4")) for a, b in zip(starts[k : k + 10_000].tolist(), ends[k : k + 10_000].tolist())]
                part = slice(k, k + len(crcs))
                yield pa.RecordBatch.from_arrays(
                    [pa.array(doc_ids[part]), pa.array(starts[part] + row["base"]), pa.array(ends[part] - starts[part]), pa.array(crcs, pa.int64())],
                    ["doc_id", "start", "n_tokens", "ids_crc32"],
                )

    shards = read_shards(spark, root)
    # one shard to a task, whatever the size of the table that lists them
    spread = shards.repartitionByRange(max(1, shards.count()), "shard")
    return spread.mapInArrow(run, "doc_id bigint, start bigint, n_tokens bigint, ids_crc32 bigint")

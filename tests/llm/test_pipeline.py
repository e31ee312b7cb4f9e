"""The corpus pipeline, stage by stage, on made-up documents with odd rows among them."""

from __future__ import annotations

import random

import numpy as np
import pytest

import corpus_pipeline
from stationflow.llm import byte_bpe

GOOD = ["rain", "falls", "on", "the", "old", "town", "while", "people", "walk", "home", "under", "grey", "roofs", "and", "talk"]
PASSAGE = " ".join(f"passage{k}" for k in range(60))
SCHEMA = "doc_id bigint, text string, lang string, source string, n_chars bigint, size bigint, key string, spans array<int>"


def rows() -> list[tuple]:
    rng = random.Random(13)

    def sentence(n: int) -> str:
        return " ".join(rng.choice(GOOD) + str(rng.randrange(50)) * (rng.random() < 0.1) for _ in range(n)).capitalize() + "."

    texts: dict = {k: sentence(rng.randint(20, 80)) for k in range(300)}
    texts |= {k: sentence(30).upper().replace(" ", "!! ### ") for k in range(300, 400)}  # junk
    texts |= {400: texts[7] + " Copy.", 401: texts[7], 402: f"{sentence(30)} {PASSAGE}", 403: f"{sentence(40)} {PASSAGE}", 404: " ".join("".join(rng.choices("aeilnorst", k=5)) for _ in range(60_000)), 405: None, 406: ""}
    out = [(k, t, "en", None if k % 5 == 0 else f"s{k % 3}", 0, 1, "x", [k]) for k, t in texts.items()]
    return [*out, out[8], (9, sentence(50), *out[9][2:]), (None, sentence(50), *out[10][2:])]


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory) -> str:
    root = str(tmp_path_factory.mktemp("corpus"))
    spark.createDataFrame(rows(), SCHEMA).repartition(3).write.parquet(f"{root}/documents.parquet")
    spark.createDataFrame([(k, 1, 0) for k in range(0, 300, 2)], "doc_id bigint, quality int, toxic int").write.parquet(f"{root}/labels.parquet")
    return root


def test_every_stage(spark, folder, scratch):
    docs, seen = spark.read.parquet(f"{folder}/documents.parquet"), {}
    for name, stage in corpus_pipeline.STAGES:
        stage(spark, docs, folder).write.parquet(f"{scratch}/{name}")
        before, docs = docs, spark.read.parquet(f"{scratch}/{name}")
        assert name == "token_ids" or docs.schema.names == before.schema.names
        seen[name] = docs.collect()
        if name == "quality":  # all later stages meet the very long text, whatever the classifier thinks of it
            docs = docs.where("doc_id <> 404").union(before.where("doc_id = 404"))
    texts = {name: {r.doc_id: r.text for r in found} for name, found in seen.items() if name != "token_ids"}

    good = [r.doc_id for r in seen["quality"]]
    assert None not in good and sum(k < 300 for k in good) >= 295 and not any(300 <= k < 400 for k in good)
    assert good.count(8) == good.count(9) == 2 and {402, 403} <= set(good)
    assert 7 in texts["near_duplicates"] and not {400, 401} & texts["near_duplicates"].keys()
    assert PASSAGE in texts["repeated_passages"][402] and "passage" not in texts["repeated_passages"][403]
    assert all(r.n_chars == len(r.text or "") for r in seen["repeated_passages"] if r.text is not None)
    assert texts["repeated_passages"][404] == rows()[404][1]
    assert texts["source_mix"].keys() <= texts["repeated_passages"].keys()
    encoding = byte_bpe.load_encoding(byte_bpe.rank_file())
    ids = {r.doc_id: np.frombuffer(r.ids, "<u4").tolist() for r in seen["token_ids"]}
    assert len(seen["token_ids"]) == len(seen["source_mix"])
    assert all(encoding.decode(ids[k]) == text for k, text in texts["source_mix"].items() if k != 9)


def test_run_and_empty_tables(spark, folder, scratch):
    assert corpus_pipeline.run(spark, folder).columns == ["doc_id", "n_tokens", "ids"]
    for name in ("documents", "labels"):
        spark.read.parquet(f"{folder}/{name}.parquet").limit(0).write.parquet(f"{scratch}/{name}.parquet")
    assert corpus_pipeline.run(spark, scratch).count() == 0

import io

import numpy as np
import pytest
from tokenizers import Tokenizer

from pickwise.llm import records
from pickwise.llm.encoding import tokenizer_path

FILE = "word_bpe_49k.json"


def test_documents_come_back_in_order(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(records, "BLOCK_BYTES", 100)
    monkeypatch.setattr(records, "BLOCKS_PER_FILE", 3)
    texts = ["some words here\n", None, "", "Ünïcode\r\n", "a\nb", "long " * 40_000]
    rows = [(i * 7 % 50, texts[i % len(texts)]) for i in range(50)] + [(None, "no id"), (3, "again"), (3, "again")]
    docs = spark.createDataFrame(rows, "doc_id bigint, text string").repartition(4)
    folder = f"file://{tmp_path}/out"
    records.write_records(docs, folder, tokenizer_path(FILE), 2)
    found = sorted(records.read_records(spark, folder).collect(), key=lambda r: r.start)

    plain = Tokenizer.from_file(tokenizer_path(FILE))
    expected = sorted(((d is not None, d or 0, plain.encode(t or "", add_special_tokens=False).ids + [2]) for d, t in rows))
    assert [(r.doc_id is not None, r.doc_id or 0) for r in found] == [x[:2] for x in expected]
    at = 0
    for r in found:
        assert (r.start, r.n_tokens) == (at, len(r.ids) // 4)
        at += r.n_tokens
    key = lambda doc_id, ids: (doc_id is not None, doc_id or 0, ids)
    assert sorted(key(r.doc_id, np.frombuffer(r.ids, "<u4").tolist()) for r in found) == expected

    entry = spark.read.parquet(f"{folder}/index").where("doc_id = 21").first()
    with open(f"{tmp_path}/out/records/{entry['file']}", "rb") as file:
        doc_id, ids = records.read_at(file, entry["offset"], entry["size"])
    assert doc_id == 21 and len(ids) == entry["n_tokens"]


def test_over_a_thousand_files_of_one_task(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(records, "BLOCK_BYTES", 1)  # a block, and so a file, for each record
    monkeypatch.setattr(records, "BLOCKS_PER_FILE", 1)
    docs = spark.createDataFrame([(i, "word " * (i % 7)) for i in range(1150)], "doc_id bigint, text string")
    folder = f"file://{tmp_path}/out"
    records.write_records(docs, folder, tokenizer_path(FILE), 2)
    found = records.read_records(spark, folder).select("doc_id", "start", "n_tokens", "file").orderBy("doc_id").collect()
    assert len({r.file for r in found if r.file.startswith("part-00000")}) > 1000
    at = 0
    for r in found:
        assert r.start == at
        at += r.n_tokens


def test_damage_is_noticed():
    whole = records.frame(5, np.array([1, 2, 70_000]), 4) + b"\n"
    assert records.record_size(whole, 0) == len(whole)
    assert records.read_at(io.BytesIO(whole), 0, len(whole))[1].tolist() == [1, 2, 70_000]
    for at in range(len(whole) - 1):
        damaged = bytearray(whole)
        damaged[at] ^= 4  # deliberately corrupted for the test
        with pytest.raises(ValueError):
            records.record_size(bytes(damaged), 0)
            records.parse(bytes(damaged))


def test_no_documents(spark, tmp_path):
    docs = spark.createDataFrame([], "doc_id bigint, text string")
    records.write_records(docs, f"file://{tmp_path}/out", tokenizer_path(FILE), 2)
    assert records.read_records(spark, f"file://{tmp_path}/out").collect() == []

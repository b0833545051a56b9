import corpus_pipeline
import pytest
from paths import table_folder
from pyspark.sql import functions as F


@pytest.fixture(scope="module")
def stages(spark, tmp_path_factory):
    """What each stage returns for a small corpus."""
    folder = table_folder("sf0.001")
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    out = [docs]
    for _, stage in corpus_pipeline.STAGES:
        path = f"{tmp_path_factory.mktemp('stage')}/out"
        stage(spark, out[-1], folder).write.parquet(path)
        out.append(spark.read.parquet(path))
    return out


def test_stages_keep_the_columns_of_documents(stages):
    assert all(t.columns == stages[0].columns for t in stages[:-2])
    assert stages[-2].columns == [*stages[0].columns, "time"]


def test_most_documents_stay_and_all_that_stay_are_packed(stages):
    ids = [{r.doc_id for r in t.select("doc_id").collect()} for t in stages]
    assert all(after <= before for before, after in zip(ids, ids[1:], strict=False))
    assert ids[5] == ids[4] and len(ids[3]) > len(ids[0]) / 3


def test_whole_run(spark):
    assert corpus_pipeline.run(spark, table_folder("sf0.001")).where("length > 0").count()


def test_sources_are_packed_when_the_mix_wants_them(spark, tmp_path):
    # By code point, the first source comes early, the second evenly and the third late.
    words = {"a": 30, "b": 120, "c": 480}
    rows = [(i, "word " * words["abc"[i % 3]], "abc"[i % 3]) for i in range(1800)]
    docs = spark.createDataFrame(rows, "doc_id bigint, text string, source string")
    corpus_pipeline.mix_sources(spark, docs, "").write.parquet(f"{tmp_path}/mix")
    packed = corpus_pipeline.pack_sequences(spark, spark.read.parquet(f"{tmp_path}/mix"), "").collect()
    for number in ("sequence_id", "step_id"):
        rank = {s: i for i, s in enumerate(sorted({p[number] for p in packed}))}
        total, weighted = dict.fromkeys("abc", 0), dict.fromkeys("abc", 0.0)
        for p in packed:
            source = "abc"[p.doc_id % 3]
            total[source] += p.length
            weighted[source] += p.length * rank[p[number]] / len(rank)
        early, even, late = (weighted[s] / total[s] for s in "abc")
        assert early + 0.03 < even < late - 0.03


def test_other_columns_come_through_whatever_their_names(spark, tmp_path):
    names = ["id", "hash", "time", "size", "target", "n_words", "kept", "_words", "others", "judged", "row", "a.b"]
    docs = spark.read.parquet(f"{table_folder('sf0.001')}/documents.parquet")
    docs = docs.select("*", *(F.concat(F.lit(n), F.col("doc_id").cast("string")).alias(n) for n in names))
    for number, (_, stage) in enumerate(corpus_pipeline.STAGES[:-1]):
        out = stage(spark, docs, "")
        assert out.columns[: len(docs.columns)] == docs.columns
        out.write.parquet(f"{tmp_path}/{number}")
        docs = spark.read.parquet(f"{tmp_path}/{number}") if number < 3 else docs
    rows = spark.read.parquet(f"{tmp_path}/3")
    assert rows.columns[-1] == "time_" and rows.where("doc_id is not null").count()
    for n in names:
        assert rows.where(F.col(f"`{n}`") != F.concat(F.lit(n), F.col("doc_id").cast("string"))).count() == 0
    assert corpus_pipeline.pack_sequences(spark, rows, "").count()

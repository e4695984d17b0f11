"""Each stage of the pipeline drops what it should and nothing else, on texts made up here."""

from __future__ import annotations

import pytest

corpus_pipeline = pytest.importorskip("corpus_pipeline")


@pytest.fixture
def folder(spark, prose, tmp_path):
    """Good prose, bad text, a shared line, a copy, an edited copy and a benchmark passage."""
    good = [prose(i, 120) for i in range(60)]
    bad = [prose(100 + i, 120).replace(" ", "%%% ") for i in range(60)]
    line = "all rights to this made up line are reserved"
    passage = prose(500, 40)
    edited = good[3].split(" ")
    edited[60] = "changed"
    special = {
        200: f"{prose(200, 100)}\n{line}",
        201: f"{prose(201, 100)}\n{line}",
        202: good[2],
        203: " ".join(edited),
        204: f"{prose(204, 60)} {passage} {prose(205, 60)}",
    }
    rows = [(i, t) for i, t in enumerate(good + bad)] + list(special.items())
    docs = spark.createDataFrame([(i, t, "en", "web", len(t)) for i, t in rows], "doc_id bigint, text string, lang string, source string, n_chars bigint")
    docs.write.parquet(f"{tmp_path}/documents.parquet")
    labels = spark.createDataFrame([(i, int(i < 60)) for i in range(120)], "doc_id bigint, quality int")
    labels.write.parquet(f"{tmp_path}/labels.parquet")
    spark.createDataFrame([("q1", passage)], "item_id string, text string").write.parquet(f"{tmp_path}/benchmark.parquet")
    return str(tmp_path), line


def test_stages_keep_clean_documents_and_drop_the_rest(spark, folder):
    source, line = folder
    docs = spark.read.parquet(f"{source}/documents.parquet")
    kept = {}
    for name, stage in corpus_pipeline.STAGES[:-1]:
        after = stage(spark, docs, source)
        assert after.columns == docs.columns
        kept[name] = {r.doc_id: r.text for r in after.collect()}
        docs = spark.createDataFrame(after.collect(), docs.schema)
    clean = set(range(60)) | {200, 201}
    assert kept["quality"].keys() == clean | {202, 203, 204}
    assert kept["lines"].keys() == clean | {203, 204}
    assert line in kept["lines"][200] and line not in kept["lines"][201]
    assert len(kept["near duplicates"]) == len(clean) + 1 and len({3, 203} & kept["near duplicates"].keys()) == 1
    assert kept["benchmark"].keys() == kept["near duplicates"].keys() - {204}
    packed = corpus_pipeline.STAGES[-1][1](spark, docs, source)
    assert {r.doc_id for r in packed.select("doc_id").collect()} == kept["benchmark"].keys()

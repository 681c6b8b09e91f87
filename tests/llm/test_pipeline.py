"""The corpus pipeline over the small tables."""

from pyspark.sql import functions as F

import corpus_pipeline
from clickweave.session import read_table


def test_pipeline_keeps_columns_and_removes_copies(spark, small_dir):
    docs = read_table(spark, small_dir, "documents")
    found = corpus_pipeline.run(spark, small_dir)
    assert found.columns == [*docs.columns, "token_ids", "n_tokens", "round_trip"]
    rows = found.collect()
    assert 0.5 * docs.count() < len(rows) < docs.count()
    assert len({r.doc_id for r in rows}) == len({r.text for r in rows}) == len(rows)
    assert all(r.round_trip for r in rows)


def test_stages_take_odd_rows_and_leave_clashing_columns_alone(spark, small_dir):
    docs = read_table(spark, small_dir, "documents").limit(20).withColumns(
        {"score": F.lit("mine"), "predicted": F.lit("mine"), "lang_pred": F.lit("mine"), "component_id": F.lit("mine"), "contaminated": F.lit("mine")})
    docs = docs.unionByName(docs.limit(1).withColumns({"doc_id": F.lit(-1).cast("bigint"), "text": F.lit(None).cast("string"), "lang": F.lit(None).cast("string")}))
    for name, stage in corpus_pipeline.STAGES[:4]:
        for rows in (docs, docs.limit(0)):
            found = stage(spark, rows, small_dir)
            assert found.columns == docs.columns, name
            assert {r.score for r in found.collect()} <= {"mine"}

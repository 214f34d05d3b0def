import os

import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from fleetlake.llm import jobs, quality
from tests.llm.samples import odd_texts


def test_stages_keep_columns_and_pack_what_is_left(spark):
    folder = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")
    docs = jobs.table(spark, folder, "documents")
    columns = docs.columns
    counts = [docs.count()]
    for _, stage in corpus_pipeline.STAGES[:-1]:
        docs = corpus_pipeline.materialize(stage(spark, docs, folder), "test")
        assert docs.columns == columns
        counts.append(docs.count())
    assert counts == sorted(counts, reverse=True) and counts[-1] > 0.3 * counts[0]
    packed = corpus_pipeline.pack_sequences(spark, docs, folder)
    assert packed.select("doc_id").distinct().count() == docs.count()


def test_graded_documents(spark):
    folder = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")
    graded = jobs.document_grades(spark, folder).join(jobs.ratings(spark, folder), "doc_id")
    right = {r.grade: r.right for r in graded.groupBy("grade").agg({"*": "count", "kept": "max"}).selectExpr("grade", "`count(1)` AS right").collect()}
    kept = {r.grade: r["count"] for r in graded.where("kept").groupBy("grade").count().collect()}
    assert kept[2] > 0.95 * right[2]
    assert kept.get(0, 0) + kept.get(1, 0) < 0.3 * (right[0] + right[1])


def test_grades_of_documents_the_model_has_not_seen(spark):
    folder = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.1")
    documents, ratings = jobs.table(spark, folder, "documents"), jobs.ratings(spark, folder)
    held_out = F.pmod(F.xxhash64("doc_id", F.lit("held out")), F.lit(3)) == 0
    model = quality.train_grades(documents, ratings.where(~held_out))
    graded = quality.with_grades(documents.join(ratings.where(held_out), "doc_id"), model)
    kept = {r.grade: r.share for r in graded.groupBy("grade").agg(F.avg((F.col("tail_probability") >= 0.5).cast("int")).alias("share")).collect()}
    assert kept[2] > 0.97
    assert kept[1] < 0.1
    assert kept[0] < 0.1


@pytest.mark.parametrize("rows", [odd_texts(), []], ids=["odd", "empty"])
def test_stages_leave_other_columns_alone(spark, rows):
    folder = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")
    names = ["row_key", "kept_text", "grade", "tail_probability", "expected_grade", "n_dropped", "component_id", "contaminated"]
    schema = "doc_id long, text string, n_chars long, " + ", ".join(f"{name} string" for name in names)
    docs = spark.createDataFrame([(i, t, None, *(f"{name} of {i}" for name in names)) for i, t in rows], schema)
    for name, stage in corpus_pipeline.STAGES[:-1]:
        # Each stage gets all rows: the classifier would leave few of these texts.
        kept = stage(spark, docs, folder)
        assert kept.columns == docs.columns
        found = kept.collect()
        assert all(r[column] == f"{column} of {r.doc_id}" for r in found for column in names)
        if name == "repeated lines":
            assert len(found) == len(rows)
            assert all(r.n_chars == (None if r.text is None else len(r.text)) for r in found)
        if name == "near duplicates" and rows:
            assert len({(r.doc_id, r.text) for r in found}) == len(found) < len(rows)
    assert corpus_pipeline.pack_sequences(spark, docs, folder).select("doc_id").distinct().count() == len({i for i, _ in rows})


def test_ratings_of_documents_with_clashing_columns(spark):
    # Made-up texts, rated by the word they hold.
    rows = [(i, None if i == 3 else f"{'fine' if i % 2 else 'poor'} text {i}", "x", i) for i in range(60)]
    docs = spark.createDataFrame([*rows, rows[5], (None, "fine", "x", 0), (99, "", "x", 0)], "doc_id long, text string, grade string, rated_id long")
    ratings = spark.createDataFrame([(i, i % 2) for i in range(60)] + [(None, 1), (7, None), (5, 1)], "doc_id long, grade int")
    model = quality.train_grades(docs, ratings, bits=12)
    graded = {r.doc_id: r for r in quality.with_grades(docs, model).collect()}
    assert graded[11].tail_probability > 0.5 > graded[12].tail_probability
    assert graded[11].grade == "x" and graded[99].tail_probability == graded[3].tail_probability
    none = quality.train_grades(docs.limit(0), ratings.limit(0), bits=12)
    assert quality.with_grades(docs, none).where("tail_probability < 0.5").isEmpty()

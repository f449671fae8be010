"""The digest index keeps one document per text, across batches."""

from __future__ import annotations

from ridelake.llm import digest_index as d

SCHEMA = "doc_id long, text string, keep_id string"


def test_documents(spark, small_tables, same_as_sql):
    same_as_sql(d.deduplicate_documents(spark, small_tables), d.DEDUPLICATE_DOCUMENTS_SQL, small_tables)


def test_batches_and_repeats(spark, tmp_path):
    # Texts made up for the test.
    d.open_index(spark, "digests_test", str(tmp_path), 4)
    first = spark.createDataFrame([(5, "a  b", "x"), (3, "a\nb", "x"), (7, None, "x"), (8, "", "x"), (9, " ", "x")], SCHEMA)
    second = spark.createDataFrame([(1, "a b", "x"), (2, "new", "x"), (2, "new", "x"), (None, "new", "x"), (None, "n", "x")], SCHEMA)
    answer = {5: 3, 3: 3, 7: 7, 8: 7, 9: 9}
    for _ in range(2):  # a repeated batch changes nothing
        rows = d.add_documents(spark, "digests_test", first, 4).collect()
        assert {r.doc_id: r.keep_id for r in rows} == answer
        assert {r.doc_id for r in rows if r.kept} == {3, 7, 9}
    rows = d.add_documents(spark, "digests_test", second, 4).collect()
    assert sorted((r.doc_id or 0, r.keep_id or 0, r.group_size, r.kept) for r in rows) == [
        (0, 0, 1, True), (0, 2, 3, False), (1, 3, 1, False), (2, 2, 3, True), (2, 2, 3, True)]
    assert spark.table("digests_test").count() == 5
    assert d.add_documents(spark, "digests_test", second.where("false"), 4).count() == 0
    spark.sql("DROP TABLE digests_test")


def test_plan_is_a_merge_join_without_an_index_shuffle(spark, tmp_path):
    d.open_index(spark, "digests_plan", str(tmp_path), 4)
    new = spark.range(3).selectExpr("string(id) text_sha256").groupBy("text_sha256").count()
    plan = new.hint("merge").join(spark.table("digests_plan"), "text_sha256", "left_anti")._jdf.queryExecution().executedPlan().toString()
    assert "SortMergeJoin" in plan and plan.count("Exchange") == 1
    spark.sql("DROP TABLE digests_plan")


def test_buckets_follow_the_number_of_texts():
    assert [d.buckets_for(n) for n in (0, 16_000_000, 16_000_001, 10**10)] == [16, 16, 17, 10_000]

"""What near-copy search files doesn't grow with the number of tasks."""

from __future__ import annotations

from ledgerlens.llm import near_text


def test_filed_rows_do_not_depend_on_the_number_of_tasks(spark, small_dir):
    docs = spark.read.parquet(f"{small_dir}/documents.parquet")
    owners = near_text.shingle_table(docs).where("node is not null").selectExpr("node", "n_shingles n").checkpoint()
    before, counts = spark.conf.get("spark.sql.shuffle.partitions"), set()
    for tasks in ("8", "211"):
        spark.conf.set("spark.sql.shuffle.partitions", tasks)
        counts.add(near_text._file(docs, near_text._tasks_by_band(owners), {}).count())
    spark.conf.set("spark.sql.shuffle.partitions", before)
    assert len(counts) == 1 and counts.pop() > 0

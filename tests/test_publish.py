"""Publishing tables: counts while writing, exact copies, date partitions, SQL access."""

import os

from fixtures import frames
from jevons.plans import flows


def test_a_second_publication_replaces_the_catalog_table(spark, tmp_path):
    goods = frames(spark)[1]
    for copy in (goods, goods.limit(2)):
        flows.publish_tables({"published_goods": copy}, str(tmp_path / "pub"), persistent=True)
        assert spark.table("published_goods").count() == copy.count()
    spark.sql("DROP TABLE published_goods")


def test_published_copies_are_exact_and_partitioned(spark, tmp_path):
    prices, goods, cats = frames(spark)
    prices = prices.unionByName(prices.limit(3))  # repeated rows stay
    root = str(tmp_path / "pub")
    counts = {r["table"]: r["rows"] for r in flows.publish_tables(
        {"products": goods, "categories": cats, "prices": prices}, root, partition_by={"prices": "date"}
    ).collect()}
    assert counts == {"products": goods.count(), "categories": cats.count(), "prices": prices.count()}
    (release,) = os.listdir(os.path.join(root, "prices"))
    folders = sorted(d for d in os.listdir(os.path.join(root, "prices", release)) if d.startswith("date="))
    assert folders[0] == "date=2025-05-16" and len(folders) == 6
    back = spark.sql("SELECT seq, date, product_id, category_id, name, price, loaded_at FROM prices")
    assert back.exceptAll(prices).count() == 0 and prices.exceptAll(back).count() == 0
    assert spark.sql("SELECT count(*) FROM prices WHERE date = DATE '2025-05-18'").first()[0] == 4


def test_rows_are_made_once_while_they_are_published(spark, tmp_path):
    made = spark.sparkContext.accumulator(0)

    def count(batches):
        for batch in batches:
            made.add(batch.num_rows)
            yield batch

    rows = spark.range(100).selectExpr("id", "date_add(DATE'2025-05-17', CAST(id % 3 AS INT)) AS date").mapInArrow(count, "id BIGINT, date DATE")
    flows.publish_tables({"counted": rows}, str(tmp_path), partition_by={"counted": "date"})
    assert made.value == 100

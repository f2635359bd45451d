"""Catalogue parsing on a hand-written document, and its GBK export."""

import os

from jevons.operators import taxonomy
from jevons.plans import flows

S, U = " ", "　"
# A made-up catalogue document, one entry per line.
LINES = [
    f"名称{S*2}单位{S*2}代码",
    f"总指数{S*2}1100000000",
    f"食品{S*2}类{S*2}11010000",
    f"续表{S}1101999900",
    f"粮食(3){S*2}类{S*2}1101010000",
    f"大米(2){U*2}千{U}克{U*2}1101010100",
    f"粳米{S*2}千克{S*2}1101010101",
    f"1200000000{S*2}服务",
    f"理发{S*2}次{S*2}1201010000",
]
EXPECTED = [
    (2, "1100000000", "总指数", "1100000000", 0, 1, None),
    (3, "1101000000", "食品", "类", 0, 2, "1100000000"),
    (5, "1101010000", "粮食", "类", 3, 3, "1101000000"),
    (6, "1101010100", "大米", "千克", 2, 4, "1101010000"),
    (7, "1101010101", "粳米", "千克", 0, 5, "1101010100"),
    (8, "1200000000", "1200000000", "服务", 0, 1, None),
    (9, "1201010000", "理发", "次", 0, 3, None),
]


def _docs(spark):
    return spark.createDataFrame([(1, "t", "\r\n".join(LINES))], "doc_id BIGINT, title STRING, text STRING")


def test_parse_document(spark):
    got = taxonomy.parse_taxonomy(_docs(spark)).orderBy("line_no").collect()
    assert [tuple(r)[1:] for r in got] == EXPECTED


def test_orphans_and_counts(spark):
    parsed = taxonomy.parse_taxonomy(_docs(spark))
    assert [r["line_no"] for r in taxonomy.taxonomy_orphans(parsed).collect()] == [9]
    counts = {(r["level"]): (r["rows"], r["orphans"]) for r in taxonomy.taxonomy_level_counts(parsed).collect()}
    assert counts == {1: (2, 0), 2: (1, 0), 3: (2, 1), 4: (1, 0), 5: (1, 0)}


def test_gbk_export(spark, tmp_path):
    path = str(tmp_path / "catalogue")
    flows.export_taxonomy_csv(_docs(spark), path)
    part = sorted(p for p in os.listdir(path) if p.endswith(".csv"))
    text = b"".join(open(os.path.join(path, p), "rb").read() for p in part).decode("gbk")
    assert text.splitlines()[0] == "分类代码,分类名称,计量单位,必需规格数,层级,父级代码"
    assert "1101010100,大米,千克,2,4,1101010000" in text

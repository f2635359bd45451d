"""Vector groups against all-pairs comparison, empty tables, and the pipeline from end to end."""

import os
import tracemalloc

import corpus_pipeline
import numpy as np
from jevons.llm import byte_bpe, chat_format, main_text, near_vectors, packing, quality, secret_scan, set_join
from jevons.llm.jobs import RANKS, TOKENIZER, tokenizer_file
from pyspark.sql import functions as F


def test_vector_groups_equal_all_pairs_comparison(spark):
    rng = np.random.default_rng(4)
    centres = rng.normal(size=(60, 24))
    rows = [(int(i), (centres[i % 60] + rng.normal(size=24) * 0.12).tolist(), int(i % 60 % 3)) for i in range(600)]
    rows += [(600 + i, [2 * x for x in rows[0][1]], 0) for i in range(3)]
    odd = [(700, None, 1), (701, [0.0] * 24, 1), (702, [float("nan")] * 24, 1), (703, [None] * 24, 1), (704, rows[0][1], None), (705, [], 0)]
    got = {r["vec_id"]: r for r in near_vectors.link_vectors(
        spark.createDataFrame(rows + odd, "vec_id BIGINT, embedding ARRAY<DOUBLE>, label INT"), 0.93).collect()}
    x = np.array([r[1] for r in rows])
    x /= np.linalg.norm(x, axis=1, keepdims=True)
    labels = np.array([r[2] for r in rows])
    near = (x @ x.T >= 0.93) & (labels[:, None] == labels)
    ids, group = np.array([r[0] for r in rows]), np.arange(len(rows))
    for _ in range(len(rows)):
        new = np.array([group[near[i]].min() for i in range(len(rows))])
        if (new == group).all():
            break
        group = new
    found = sum(got[i]["component_id"] == ids[g] and got[i]["n_links"] == near[k].sum() - 1
                for k, (i, g) in enumerate(zip(ids.tolist(), group, strict=True)))
    assert found == len(rows)
    assert all(got[i]["n_links"] == 0 and got[i]["component_id"] == i and got[i]["kept"] for i, _, _ in odd)


def turned(rng, x, cosine):
    """Unit vectors at the given cosine to the rows of ``x``, in random directions."""
    away = rng.normal(size=x.shape)
    away -= (away * x).sum(1, keepdims=True) * x
    return cosine * x + np.sqrt(1 - cosine ** 2) * away / np.linalg.norm(away, axis=1, keepdims=True)


def linked_vectors(spark, x):
    rows = [(i, v, 0) for i, v in enumerate(x.tolist())]
    return {r["vec_id"]: r for r in near_vectors.link_vectors(
        spark.createDataFrame(rows, "vec_id BIGINT, embedding ARRAY<DOUBLE>, label INT").repartition(8), 0.93).collect()}


def test_pairs_without_other_neighbours_are_found_beside_a_large_group(spark, monkeypatch):
    monkeypatch.setattr(near_vectors, "BLOCK", 64)
    rng = np.random.default_rng(8)
    x = rng.normal(size=(6000, 64))
    x /= np.linalg.norm(x, axis=1, keepdims=True)
    group = turned(rng, np.repeat(x[:1], 600, 0), 0.99)
    got = linked_vectors(spark, np.concatenate([x, turned(rng, x, 0.935), group]))
    assert sum(got[6000 + i]["component_id"] == i for i in range(6000)) >= 0.99 * 6000
    assert all(got[12000 + i]["component_id"] == 0 and got[12000 + i]["n_links"] >= 599 for i in range(600))


def test_links_between_groups_of_closer_vectors_join_them(spark):
    rng = np.random.default_rng(9)
    centre = np.eye(64)[:1]
    centres = np.repeat(np.concatenate([centre, turned(rng, centre, 0.945)]), 40, 0)
    got = linked_vectors(spark, turned(rng, centres, 0.9995))
    assert {(r["component_id"], r["n_links"]) for r in got.values()} == {(0, 79)}


def test_recall_is_measured_and_high_for_vectors_that_lean_one_way(spark, monkeypatch):
    monkeypatch.setattr(near_vectors, "BLOCK", 128)
    rng = np.random.default_rng(10)
    x = rng.normal(size=(2000, 64)) / 8 + 1.5 * np.eye(64)[0]  # mean cosine of about 0.7
    x /= np.linalg.norm(x, axis=1, keepdims=True)
    rows = [(i, v, 0) for i, v in enumerate(np.concatenate([x, turned(rng, x, 0.935)]).tolist())]
    vectors = spark.createDataFrame(rows, "vec_id BIGINT, embedding ARRAY<DOUBLE>, label INT").repartition(8)
    groups = near_vectors.link_vectors(vectors, 0.93)
    links, found = near_vectors.link_recall(vectors, groups, 0.93, every=10).first()
    assert links >= 400 and found >= 0.99 * links
    alone = groups.withColumn("component_id", F.col("vec_id"))
    assert tuple(near_vectors.link_recall(vectors, alone, 0.93, every=10).first()) == (links, 0)
    cells = near_vectors._cells(near_vectors._unit_vectors(vectors).withColumn("copies", F.lit(1).cast("long")), 0.93)
    compared = cells.groupBy("part").count().agg(F.sum(F.col("count") ** 2) / F.sum("count")).first()[0]
    assert compared < 0.1 * len(rows)  # vectors that each one meets per division


def test_empty_tables_give_empty_results(spark):
    docs = spark.createDataFrame([], "doc_id BIGINT, text STRING")
    ranks = tokenizer_file(RANKS)
    results = [
        set_join.link_similar(docs), packing.pack_documents(docs, tokenizer_file(TOKENIZER)), byte_bpe.encode_texts(docs, ranks),
        secret_scan.mask_secrets(docs, ranks), secret_scan.scan_secrets(docs, ranks),
        near_vectors.link_vectors(spark.createDataFrame([], "vec_id BIGINT, embedding ARRAY<FLOAT>, label INT")),
        main_text.extract_main_text(spark.createDataFrame([], "page_id BIGINT, url STRING, html STRING")),
        chat_format.read_back(chat_format.format_turns(
            spark.createDataFrame([], "conv_id BIGINT, turn BIGINT, role STRING, text STRING"))),
    ]
    assert [r.count() for r in results] == [0] * len(results)


def test_repeated_rows_and_rows_without_id_are_judged_by_their_text(spark):
    story, other = (" ".join(f"{w}{i}" for i in range(40)) for w in ("a", "b"))
    rows = [(1, story)] * 5 + [(2, story), (None, story), (None, other), (None, other), (3, ""), (3, ""), (4, None), (None, "")]
    docs = spark.createDataFrame(rows, "doc_id BIGINT, text STRING").repartition(3)
    own_key = set_join.one_per_group(docs.selectExpr("doc_id", "text", "'own' AS row_key")).collect()
    assert {r["row_key"] for r in own_key} == {"own"}
    kept = sorted(((r["doc_id"], r["text"]) for r in own_key), key=str)
    assert kept == sorted([(1, story), (None, other), (3, ""), (4, None), (None, "")], key=str)
    labels = spark.createDataFrame([], "doc_id BIGINT, quality INT")
    assert quality.keep_good(docs, labels, 0.5).count() == len(rows) and quality.keep_good(docs, labels, 0.6).count() == 0


def test_pipeline_stages_keep_columns_and_pack_what_is_left(spark, data_dir):
    folder = os.path.join(data_dir, "sf0.001")
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    kept = docs
    for _, stage in corpus_pipeline.STAGES[:-1]:
        after = stage(spark, kept, folder)
        assert after.columns == docs.columns and 0 < after.count() <= kept.count()
        kept = after
    packed = corpus_pipeline.run(spark, folder)
    assert packed.select("doc_id").distinct().count() == kept.select("doc_id").distinct().count()


def test_counting_frequent_shingles_takes_little_memory():
    frequent = set_join.FrequentItems(1 << 16)
    tracemalloc.start()
    try:
        for start in range(0, 1 << 22, 1 << 16):
            frequent.add(np.arange(start, start + (1 << 16), dtype=np.uint64))
        assert tracemalloc.get_traced_memory()[1] < 48 << 20
    finally:
        tracemalloc.stop()

"""The corpus pipeline on small made-up documents: what each stage drops, odd rows and clashing columns."""

import random

import pytest

import corpus_pipeline

COLUMNS = "doc_id bigint, text string, lang string, source string, n_chars bigint"
CLASHES = "target double, epochs int, stop int, size bigint, epoch string, key string, score double, copies int, fingerprint string, n int, id int"


@pytest.fixture(scope="module")
def tables(spark, tmp_path_factory):
    rng = random.Random(9)
    good, bad = [f"river{i}" for i in range(300)], [f"spam{i}" for i in range(5)]
    texts = [" ".join(rng.choices(good if i % 4 else bad, k=80)) for i in range(200)]
    passage = " ".join(rng.choices(good, k=40))
    texts += [texts[1]] * 3 + [passage + " " + passage, None, "", " \n", "river1 " * 30_000]
    clash = [c.split()[0] for c in CLASHES.split(", ")]
    rows = [(i, t, None, f"s{i % 3}" if i % 5 else None, None, *[None] * len(clash)) for i, t in enumerate(texts)]
    folder = str(tmp_path_factory.mktemp("corpus"))
    spark.createDataFrame(rows, f"{COLUMNS}, {CLASHES}").repartition(3).write.parquet(f"{folder}/documents.parquet")
    labels = [(i, int(i % 4 > 0), 0) for i in range(200)]
    spark.createDataFrame(labels, "doc_id bigint, quality int, toxic int").write.parquet(f"{folder}/labels.parquet")
    spark.createDataFrame([("item", passage)], "item_id string, text string").write.parquet(f"{folder}/benchmark.parquet")
    return folder, texts


def test_pipeline_drops_what_its_stages_name(spark, tables):
    folder, texts = tables
    columns = spark.read.parquet(f"{folder}/documents.parquet").columns
    out = corpus_pipeline.run(spark, folder)
    assert sorted(out.columns) == sorted(columns)
    epochs = {}
    for row in out.collect():
        assert row.text == texts[row.doc_id]
        epochs.setdefault(row.doc_id, []).append(row.epoch)
    assert all(sorted(e) == list(range(1, len(e) + 1)) and len(e) <= 2 for e in epochs.values())
    assert not {i for i in epochs if i < 200 and i % 4 == 0}  # poor quality
    assert not {1, 200, 201, 203} & set(epochs)  # copies of a text but the last, and the test passage
    assert len(epochs) > 100


def test_every_stage_takes_an_empty_table(spark, tables):
    folder, _ = tables
    docs = spark.read.parquet(f"{folder}/documents.parquet").limit(0)
    for _, stage in corpus_pipeline.STAGES:
        assert stage(spark, docs, folder).count() == 0

"""Each pipeline stage on real and on odd documents, and the whole run."""

import pytest

import corpus_pipeline
from corpus_pipeline import STAGES


def test_stages_keep_good_documents_and_their_columns(spark, sf001):
    docs = spark.read.parquet(f"{sf001}/documents.parquet")
    labels = spark.read.parquet(f"{sf001}/labels.parquet")
    before = docs.count()
    known, good, single = (stage for _, stage in STAGES[:3])
    kept = known(spark, docs, sf001).cache()
    assert kept.columns == docs.columns and kept.count() == before
    kept = good(spark, kept, sf001).cache()
    marked = kept.join(labels, "doc_id").groupBy("quality").count().collect()
    assert {r.quality: r["count"] for r in marked} == {1: labels.filter("quality = 1").count()}
    kept = single(spark, kept, sf001)
    groups = corpus_pipeline.near_duplicates.near_duplicate_groups(kept, 0.8)
    assert 0 < kept.count() < before and groups.filter("NOT kept").count() == 0


def test_whole_run(spark, sf001):
    batches = corpus_pipeline.run(spark, sf001)
    assert batches.columns == ["doc_id", "n_tokens", "padded_length", "batch", "padding"]
    assert 100 < batches.count() == batches.select("doc_id").distinct().count() < 1000


@pytest.fixture
def odd_dir(spark, tmp_path):
    """Labels made up for the test, half of them null."""
    spark.createDataFrame([(k, k % 2 if k % 3 else None, None) for k in range(20)],
                          "doc_id long, quality int, toxic int").write.parquet(f"{tmp_path}/labels.parquet")
    return str(tmp_path)


@pytest.mark.parametrize("name, stage", STAGES)
def test_odd_documents(spark, odd_dir, name, stage):
    # Texts made up for the test; the last two columns have names that operators use.
    text = "several plain words make up this text number {}"
    rows = [(k, text.format(k) * 3, "en", f"s{k % 2}", k, 0.5, "x") for k in range(30)]
    rows += [(None, text, None, None, None, None, None), (40, None, None, "s1", 0, 0.5, "x"),
             (41, "", "en", "s1", 0, 0.5, "x"), rows[0], rows[0], (42, "long words " * 50_000, "en", "s0", 1, 1., "")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, "
                                       "n_chars long, score double, chance string")
    got = stage(spark, docs, odd_dir)
    assert name == "packing" or got.columns == docs.columns
    assert got.count() > 0
    assert stage(spark, docs.limit(0), odd_dir).count() == 0
    unlabelled = docs.withColumn("lang", docs.lang.substr(9, 1)).filter("doc_id > 25")
    assert stage(spark, unlabelled, odd_dir).count() >= 0

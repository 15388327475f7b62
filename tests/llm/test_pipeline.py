import corpus_pipeline


def test_stages_keep_the_columns_and_place_every_row(spark, sf_mid):
    docs = spark.read.parquet(f"{sf_mid}/documents.parquet")
    out = corpus_pipeline.run(spark, sf_mid)
    assert out.columns == [*docs.columns, "slot", "shard"]
    rows = out.collect()
    assert 100 < len({r.doc_id for r in rows}) <= docs.count()
    assert max(sum(1 for r in rows if r.doc_id == d) for d in {r.doc_id for r in rows[:50]}) <= 3
    assert all(r.shard in corpus_pipeline.SHARDS for r in rows)


def test_unwanted_documents_go_and_others_stay(spark, sf_mid, make_docs):
    docs = spark.read.parquet(f"{sf_mid}/documents.parquet")
    item = spark.read.parquet(f"{sf_mid}/benchmark.parquet").orderBy("item_id").first().text
    clean = "a short walk through the old town brings visitors to the river and its mills " * 2
    planted = docs.union(make_docs([(-1, clean), (-2, clean), (-3, f"words before {item} words behind"), (-4, None), (-5, None), (-6, "")]))

    kept = {r.doc_id for r in corpus_pipeline.drop_toxic(spark, planted, sf_mid).collect()}
    labels = spark.read.parquet(f"{sf_mid}/labels.parquet").collect()
    toxic, fine = ([r.doc_id in kept for r in labels if r.toxic == y] for y in (1, 0))
    assert sum(toxic) < 0.5 * len(toxic) and sum(fine) > 0.95 * len(fine) and {-1, -2, -4, -6} <= kept

    kept = [r.doc_id for r in corpus_pipeline.drop_near_duplicates(spark, planted, sf_mid).collect()]
    assert -2 in kept and -1 not in kept and {-3, -4, -5, -6} <= set(kept)

    kept = {r.doc_id for r in corpus_pipeline.drop_contaminated(spark, planted, sf_mid).collect()}
    assert -3 not in kept and {-1, -2, -4, -5, -6} <= kept


def test_stages_take_an_empty_table(spark, sf_mid):
    docs = spark.read.parquet(f"{sf_mid}/documents.parquet").limit(0)
    for _, stage in corpus_pipeline.STAGES:
        assert stage(spark, docs, sf_mid).count() == 0

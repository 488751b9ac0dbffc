def test_stages_keep_columns_and_decide(spark, scratch):
    import corpus_pipeline as cp
    good = [(i, " ".join(f"{w}{i % 50}" for w in "some words that make a text worth its place in the corpus".split()), "en", f"s{i % 3}", 0)
            for i in range(60)]
    bad = [(100 + i, f"w{i}### " * 20, "en", "s1", 0) for i in range(30)]
    docs = spark.createDataFrame([*good, *bad, (200, None, None, None, None)],
                                 "doc_id long, text string, lang string, source string, n_chars long")
    docs.write.parquet(f"{scratch}/documents.parquet")
    spark.createDataFrame([(i, int(i < 100), 0) for i, *_ in [*good, *bad]], "doc_id long, quality int, toxic int").write.parquet(
        f"{scratch}/labels.parquet")
    spark.createDataFrame([(1, good[7][1])], "item_id long, text string").write.parquet(f"{scratch}/benchmark.parquet")
    kept = docs
    for name, stage in cp.STAGES[:3]:
        kept = stage(spark, kept, scratch)
        assert kept.columns == docs.columns
    ids = {r.doc_id for r in kept.collect()}
    assert ids - {200} == set(range(50)) - {7}
    index = cp.run(spark, scratch).collect()
    assert {r.doc_id for r in index} <= ids and sum(r.n_tokens for r in index) == max(r.start + r.n_tokens for r in index)


def test_token_files_keep_the_training_order(spark, scratch):
    import corpus_pipeline as cp
    ids = [(i * 37) % 101 for i in range(101)] + [5, 5, 3]
    rows = spark.createDataFrame([(at, i, f"text {i}") for at, i in enumerate(ids)], "at long, doc_id long, text string")
    rows.repartitionByRange(7, "at").sortWithinPartitions("at").drop("at").write.parquet(f"{scratch}/mixture")
    index = cp.write_tokens(spark, spark.read.parquet(f"{scratch}/mixture"), scratch)
    assert [r.doc_id for r in index.orderBy("start").collect()] == ids

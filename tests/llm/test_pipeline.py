"""The whole pipeline on a small made-up corpus with one planted case for each stage."""

from __future__ import annotations

import random

import corpus_pipeline


def test_each_stage_takes_out_its_own_and_keeps_the_rest(spark, prose, tmp_path):
    rng, tables = random.Random(4), str(tmp_path)
    def mean(n):
        return [w for x in prose(n) for w in (x, rng.choice(["snarkwad", "grumblefit", "blightface"]))]
    texts = {i: prose(100) for i in range(60)} | {i: mean(50) for i in range(60, 100)}
    texts[20] = texts[10][:-1] + ["changed"]
    passage, item = prose(60), prose(25)
    texts[5][30:30] = passage
    texts[25][30:30] = passage
    texts[30][50:50] = item
    docs = spark.createDataFrame([(i, " ".join(t), "en", "web", len(" ".join(t))) for i, t in texts.items()],
                                 "doc_id long, text string, lang string, source string, n_chars long")
    docs.write.parquet(f"{tables}/documents.parquet")
    spark.createDataFrame([(i, int(i >= 60), 1) for i in texts], "doc_id long, toxic int, quality int").write.parquet(f"{tables}/labels.parquet")
    spark.createDataFrame([(1, " ".join(item))], "item_id long, text string").write.parquet(f"{tables}/benchmark.parquet")

    left = docs
    gone = []
    for _, stage in corpus_pipeline.STAGES[:-1]:
        after = stage(spark, left, tables)
        assert after.columns == docs.columns
        gone.append({r.doc_id for r in left.collect()} - {r.doc_id for r in after.collect()})
        left = after
    assert gone == [set(range(60, 100)), {20}, set(), {30}]
    kept = {r.doc_id: r for r in left.collect()}
    assert " ".join(passage) in kept[5].text and " ".join(passage) not in kept[25].text
    assert kept[25].n_chars == len(kept[25].text)
    assert {r.doc_id for r in corpus_pipeline.run(spark, tables).collect()} == set(kept)


def test_only_texts_emptied_by_cutting_go(documents, prose):
    passage = " ".join(prose(80))
    docs = documents([(1, passage), (2, passage), (3, ""), (4, " \n"), (5, None)])
    left = corpus_pipeline.cut_repeated_passages(docs.sparkSession, docs, "")
    assert left.columns == docs.columns
    assert {r.doc_id: r.text for r in left.collect()} == {1: passage, 3: "", 4: " \n", 5: None}


def test_documents_with_a_whole_short_benchmark_item_go(spark, documents, prose, tmp_path):
    question, phrase = prose(9), prose(3)
    spark.createDataFrame([(1, " ".join(question)), (2, " ".join(phrase))], "item_id long, text string").write.parquet(f"{tmp_path}/benchmark.parquet")
    docs = documents([(1, " ".join(prose(20) + question + prose(20))), (2, " ".join(prose(20) + question[:8] + prose(20))),
                      (3, " ".join(prose(20) + phrase + prose(20)))])
    assert {r.doc_id for r in corpus_pipeline.drop_contaminated(spark, docs, str(tmp_path)).collect()} == {2, 3}


def test_a_score_that_documents_bring_along_stays(spark, prose, tmp_path):
    rows = [(i, " ".join(prose(20) + ["snarkwad"] * (5 * (i % 2))), 7.5) for i in range(40)]  # made-up insult
    docs = spark.createDataFrame(rows, "doc_id long, text string, score double")
    spark.createDataFrame([(i, i % 2) for i in range(40)], "doc_id long, toxic int").write.parquet(f"{tmp_path}/labels.parquet")
    left = corpus_pipeline.drop_toxic(spark, docs, str(tmp_path))
    assert left.columns == docs.columns
    assert {r.doc_id: r.score for r in left.collect()} == {i: 7.5 for i in range(0, 40, 2)}

"""The stages of the corpus pipeline, one after the other, on a small corpus."""

import random

import corpus_pipeline

COLUMNS = "doc_id long, text string, lang string, source string, n_chars long"


def test_stages_keep_clean_documents_once(spark, scratch):
    rng = random.Random(12)

    def prose(count=80):
        return " ".join("".join(rng.choices("abcdefghij", k=rng.randrange(3, 8))) for _ in range(count))

    texts = {i: prose() for i in range(1, 21)}
    shared = prose(60)
    texts |= {30: f"{texts[3]} more", 31: f"{shared}\n{prose()}", 32: f"{prose()}\n{shared}"}
    rows = [(i, text, "en", "s", len(text)) for i, text in texts.items()]
    # a repeated row, and texts without words
    rows += [rows[4], (40, None, None, None, None), (41, "", "en", "s", 0)]
    spark.createDataFrame(rows, COLUMNS).write.parquet(f"{scratch}/documents.parquet")
    spark.createDataFrame([], "doc_id long, quality int").write.parquet(f"{scratch}/labels.parquet")
    docs = spark.read.parquet(f"{scratch}/documents.parquet")
    for number, (_, stage) in enumerate(corpus_pipeline.STAGES[:3]):
        stage(spark, docs, scratch).write.parquet(f"{scratch}/{number}")
        docs = spark.read.parquet(f"{scratch}/{number}")
        assert docs.columns == ["doc_id", "text", "lang", "source", "n_chars"]
    kept = {r.doc_id: r.text for r in docs.collect()}
    assert docs.count() == len(kept) and set(kept) >= {*range(1, 21), 31, 32} and 30 not in kept
    assert kept[31] == texts[31] and kept[32] == texts[32].partition("\n")[0]
    encoded = corpus_pipeline.run(spark, scratch)
    assert {r.doc_id for r in encoded.select("doc_id").collect()} == set(kept)
    assert encoded.where("n_tokens != size(token_ids)").isEmpty()

"""The corpus pipeline on documents made up for the test."""

from __future__ import annotations

from zlib import crc32

import corpus_pipeline


def text(start: int, words: int = 80) -> str:
    return " ".join(f"word{start + i}" for i in range(words))


def write_tables(spark, path: str, texts: list[str | None]) -> None:
    docs = [(i, t, "en" if i % 2 else None, "web", len(t or ""), "x", "y") for i, t in enumerate(texts)]
    spark.createDataFrame(docs, "doc_id long, text string, lang string, source string, n_chars long, epoch string, domain string") \
        .write.parquet(f"{path}/documents.parquet")
    spark.createDataFrame([(i, 1, 0) for i in range(len(texts))], "doc_id long, quality int, toxic int") \
        .write.parquet(f"{path}/labels.parquet")


def test_stages_drop_copies_and_keep_the_rest(spark, tmp_path):
    path = str(tmp_path)
    distinct = [text(1000 * i) for i in range(12)]
    near = distinct[3].replace("word3079", "changed")
    write_tables(spark, path, [*distinct, distinct[0].upper(), distinct[1], near, None, ""])
    docs = spark.read.parquet(f"{path}/documents.parquet")
    kept = {}
    for name, stage in corpus_pipeline.STAGES[:4]:
        docs = stage(spark, docs, path)
        assert docs.columns == ["doc_id", "text", "lang", "source", "n_chars", "epoch", "domain"]
        rows = docs.collect()
        assert {(row.epoch, row.domain) for row in rows} == {("x", "y")}
        kept[name] = {row.doc_id for row in rows}
    assert kept["quality classifier"] == set(range(17))
    # Of equal texts the largest id stays; of near copies the smallest.
    assert kept["exact dedup"] == set(range(17)) - {0, 1, 15}
    assert kept["near duplicates"] == kept["exact dedup"] - {14}
    assert kept["source mixture"] < kept["near duplicates"]


def test_held_out_labels_are_not_learned(spark, tmp_path):
    """Only held-out documents are labelled bad, so nothing can be learned against them."""
    held_out = [crc32(str(i).encode()) % 5 == 0 for i in range(60)]
    docs = spark.createDataFrame([(i, "bad worse worst " * 20 if held else text(1000 * i)) for i, held in enumerate(held_out)],
                                 "doc_id long, text string")
    spark.createDataFrame([(i, int(not held)) for i, held in enumerate(held_out)], "doc_id long, quality int") \
        .write.parquet(f"{tmp_path}/labels.parquet")
    assert corpus_pipeline.keep_good_quality(spark, docs, str(tmp_path)).count() == 60


def test_whole_run(spark, tmp_path):
    path = str(tmp_path)
    write_tables(spark, path, [text(1000 * i) for i in range(20)])
    rows = corpus_pipeline.run(spark, path).collect()
    assert len({row.doc_id for row in rows}) == len(rows)
    assert 16 <= len(rows) <= 18 and all(row.n_tokens > 80 for row in rows)


def test_empty_tables(spark, tmp_path):
    write_tables(spark, str(tmp_path), [])
    assert corpus_pipeline.run(spark, str(tmp_path)).isEmpty()

import corpus_pipeline
from tests.llm.text_cases import PASSAGE


def test_stages_take_effect(spark, tmp_path):
    text = lambda seed, n=200: " ".join(f"w{seed}x{i}" for i in range(n))
    rows = [(i, text(i), "en", f"src{i % 3}", 0) for i in range(30)]
    rows += [(100, text(1) + " tail", "en", "src1", 0), (100, text(1), "en", "src1", 0)]  # near and exact copies
    rows += [(101, text(50) + " " + PASSAGE, None, None, 0), (102, text(51) + " " + PASSAGE, "en", "src2", 0)]
    rows += [(103, "again " * 100, "en", "src0", 0), (104, None, "en", "src0", 0), (None, text(60), "en", "src0", None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_chars long")
    docs.write.parquet(str(tmp_path / "documents.parquet"))
    docs = spark.read.parquet(str(tmp_path / "documents.parquet"))
    kept = []
    for _, stage in corpus_pipeline.STAGES[:-1]:
        docs = stage(spark, docs, str(tmp_path))
        assert docs.columns == ["doc_id", "text", "lang", "source", "n_chars"]
        kept.append([r.doc_id for r in docs.collect()])
    assert len(kept[0]) == len(rows) - 2 and not {103, 104} & set(kept[0])
    assert len(kept[1]) == len(kept[0]) - 2 and len({1, 100} & set(kept[1])) == 1
    assert len(kept[2]) == len(kept[1]) and docs.where("text like '%shared3%'").count() == 0
    assert corpus_pipeline.run(spark, str(tmp_path)).agg({"n_tokens": "min"}).first()[0] > 0


def test_columns_of_any_name(spark, tmp_path):
    names = ["id", "row", "kept", "copies", "_row", "text_hash", "col"]
    texts = [" ".join(f"w{i}x{k}" for k in range(60)) + " " + PASSAGE for i in range(4)] + [None, ""]
    rows = [(i, text, "en", "a", 0, *[f"{name}{i}" for name in names]) for i, text in enumerate(texts)]
    columns = ["doc_id", "text", "lang", "source", "n_chars", *names]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_chars long, " + ", ".join(f"{n} string" for n in names))
    for _, stage in corpus_pipeline.STAGES[1:-1]:
        got = stage(spark, docs, str(tmp_path))
        assert got.columns == columns
        found = got.collect()
        assert found and all(row[name] == f"{name}{row.doc_id}" for row in found for name in names)


def test_no_documents(spark, tmp_path):
    schema = "doc_id long, text string, lang string, source string, n_chars long"
    spark.createDataFrame([], schema).write.parquet(str(tmp_path / "documents.parquet"))
    assert corpus_pipeline.run(spark, str(tmp_path)).count() == 0

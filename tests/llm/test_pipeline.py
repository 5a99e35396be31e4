"""The corpus pipeline end to end."""

import corpus_pipeline


def test_stages_keep_clean_documents(spark, data_dir, tmp_path):
    folder = f"{data_dir}/sf0.001"
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    columns, left = docs.columns, [docs.count()]
    for number, (_, stage) in enumerate(corpus_pipeline.STAGES):
        stage(spark, docs, folder).write.parquet(str(tmp_path / str(number)))
        docs = spark.read.parquet(str(tmp_path / str(number)))
        left.append(docs.count())
        assert docs.columns == columns or number == len(corpus_pipeline.STAGES) - 1
    assert left == sorted(left, reverse=True) and left[-1] > left[0] / 2
    assert docs.where("not lossless").count() == 0

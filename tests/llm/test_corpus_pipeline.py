"""Stages of the corpus pipeline on made-up rows."""

from collections import Counter

import corpus_pipeline

COLUMNS = "doc_id long, text string, lang string, n_chars long"


def _row(doc_id, text):
    return doc_id, text, "en", None if text is None else len(text)


def _words(name, n=80):
    return " ".join(f"{name}{i}" for i in range(n))


def _prose(name):
    return ". ".join(f"the {a} and a {b} were of some use to {c}" for a, b, c in zip(
        *[iter(_words(name, 90).split())] * 3))


def test_repeated_rows_become_one(spark):
    rows = [_row(1, _words("a"))] * 3 + [_row(2, _words("a"))] * 2 + [_row(3, _words("b"))]
    found = corpus_pipeline.distinct_documents(spark, spark.createDataFrame(rows, COLUMNS), "")
    assert sorted(map(tuple, found.collect())) == [_row(1, _words("a")), _row(3, _words("b"))]


def test_repeated_rows_do_not_multiply(spark):
    rows = [_row(1, _words("a"))] * 3 + [_row(2, "new " + _words("a"))] * 2 + [_row(3, _words("a"))] * 2
    found = corpus_pipeline.fresh_passages(spark, spark.createDataFrame(rows, COLUMNS), "")
    assert Counter(map(tuple, found.collect())) == {_row(1, _words("a")): 3, _row(2, "new"): 2}


def test_documents_without_fault_stay(spark):
    """Neither a missing id nor a text without words is a reason to drop a row."""
    rows = [_row(1, _words("a")), _row(None, _words("a")), _row(None, _words("a")), _row(2, ""), _row(3, None)]
    docs = spark.createDataFrame(rows, COLUMNS)
    for stage in corpus_pipeline.distinct_documents, corpus_pipeline.fresh_passages:
        assert Counter(map(tuple, stage(spark, docs, "").collect())) == Counter(rows)


def test_stages_keep_other_columns_whatever_their_names(spark, data_root):
    """Texts made up for the test; the extra columns are named like those that the stages add."""
    extra = "n_words long, kept string, score double, predicted int, evidence string, n_removed int, others int, row int"
    values = (7, "no", 0.9, 5, "x", 3, 2, 1)
    prose = _prose("word")
    docs = spark.createDataFrame([(*_row(1, prose), *values)], f"{COLUMNS}, {extra}")
    folder = f"{data_root}/sf0.001"
    for name, stage in corpus_pipeline.STAGES[:-1]:
        found = stage(spark, docs, folder)
        assert found.columns == docs.columns, name
        assert [tuple(r) for r in found.collect()] == [(*_row(1, prose), *values)], name


def test_filters_drop_what_they_judge(spark, scratch_dir):
    """Texts made up for the test: junk fails the quality rules, and one like toxic examples is toxic."""
    junk = "### $$$ | | <> " * 60
    prose = {i: _prose(f"n{i}v") for i in range(8)}
    docs = spark.createDataFrame([_row(i, t) for i, t in prose.items()] + [_row(90, junk), _row(91, "too short")], COLUMNS)
    assert {r.doc_id for r in corpus_pipeline.good_documents(spark, docs, "").collect()} == set(prose)

    awful = {100 + i: f"vile awful rotten {w} and that is it" for i, w in enumerate(_words("x", 40).split())}
    fine = {300 + i: f"kind lovely gentle {w} and that is it" for i, w in enumerate(_words("y", 40).split())}
    spark.createDataFrame([(i, int(i in awful)) for i in [*awful, *fine]], "doc_id long, toxic int").write.parquet(
        f"{scratch_dir}/labels.parquet")
    docs = spark.createDataFrame([_row(i, t) for i, t in [*awful.items(), *fine.items()]], COLUMNS)
    assert {r.doc_id for r in corpus_pipeline.harmless_documents(spark, docs, scratch_dir).collect()} == set(fine)


def test_all_stages_in_a_row(spark, scratch_dir, data_root):
    """On an empty table, and on a small one: each piece of a sequence belongs to a document that is left."""
    labels = spark.read.parquet(f"{data_root}/sf0.001/labels.parquet")
    docs = spark.read.parquet(f"{data_root}/sf0.001/documents.parquet")
    for name, table in (("none", docs.limit(0)), ("some", docs)):
        labels.write.parquet(f"{scratch_dir}/{name}/labels.parquet")
        table.write.parquet(f"{scratch_dir}/{name}/documents.parquet")
    assert corpus_pipeline.run(spark, f"{scratch_dir}/none").count() == 0
    packed = corpus_pipeline.run(spark, f"{scratch_dir}/some").collect()
    ids = {r.doc_id for r in packed}
    assert 20 < len(ids) < docs.count() and ids <= {r.doc_id for r in docs.select("doc_id").collect()}
    filled = Counter()
    for r in packed:
        filled[r.sequence_id] += r.length
    assert max(filled.values()) <= 2048

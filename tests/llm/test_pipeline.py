"""What the stages from raw documents to training sequences keep."""

from __future__ import annotations

import random

import corpus_pipeline

DOCUMENT = "doc_id long, text string, lang string, source string, n_chars long"


def _prose(rng: random.Random, words: int, letters: str = "aeioustrn") -> str:
    return " ".join("".join(rng.choice(letters) for _ in range(rng.randint(2, 7))) for _ in range(words))


def _kept(stage, spark, rows):
    docs = spark.createDataFrame([(i, text, lang, "s", len(text or "")) for i, text, lang in rows], DOCUMENT)
    found = stage(spark, docs, "")
    assert found.columns == docs.columns
    return sorted((r.doc_id, r.text) for r in found.collect())


def test_different_texts_under_one_id_are_judged_apart(spark):
    rng = random.Random(1)
    a, b, c, d = (_prose(rng, 60) for _ in range(4))
    rows = [(1, a, None), (5, a + " more", None), (5, b, None), (5, b, None), (5, c, None), (7, c, None), (3, d, None), (9, d, None)]
    assert _kept(corpus_pipeline.drop_near_duplicates, spark, rows) == sorted([(1, a), (5, b), (5, c), (3, d)])


def test_short_texts_of_a_known_language_stay(spark):
    rng = random.Random(2)
    labelled = [(i, _prose(rng, 30, letters), lang) for i, (letters, lang) in enumerate(
        [("aeioustrn", "xx"), ("aeioulmdc", "yy"), ("aeiougbpf", "zz")] * 40)]
    asked = [(900, "a", None), (901, "io e", None), (902, "12 !", None), (903, None, None), (904, "\u4f60\u597d\u4e16\u754c", None)]
    kept = _kept(corpus_pipeline.keep_known_languages, spark, labelled + asked)
    assert [i for i, _ in kept] == [*range(120), 900, 901]


def test_all_texts_with_letters_stay_if_none_is_labelled(spark):
    rows = [(1, "some words", None), (2, "\u4f60\u597d", None), (3, "12 !", None), (4, None, None)]
    assert [i for i, _ in _kept(corpus_pipeline.keep_known_languages, spark, rows)] == [1, 2]


def _plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


def test_texts_pass_through_one_python_step_for_their_language(spark):
    docs = spark.createDataFrame([(1, "some words", "xx", "s", 10)], DOCUMENT)
    plan = _plan(corpus_pipeline.keep_known_languages(spark, docs, ""))
    assert plan.count("MapInArrow") == 1 and "EvalPython" not in plan


def test_mixing_does_not_shuffle_the_texts(spark):
    docs = spark.createDataFrame([(i, "some words", "xx", "ab"[i % 2], 10) for i in range(9)], DOCUMENT)
    plan = _plan(corpus_pipeline.mix_sources(spark, docs, ""))
    assert "BroadcastHashJoin" in plan and "Exchange hashpartitioning" not in plan


def test_all_stages_lead_from_documents_to_sequences(spark, tmp_path):
    """Columns whose names the stages might use themselves keep their values up to the last stage."""
    rng = random.Random(3)
    letters = {"xx": "aeioustrn", "yy": "aeioulmdc"}
    rows = [(i, _prose(rng, rng.randint(20, 90), letters[lang]), lang) for i, lang in enumerate(["xx", "yy"] * 30)]
    rows += [(100, rows[0][1], None), (101, rows[1][1] + " more", "yy"), (102, "你好世界", None), (103, None, None),
             (104, "", None), (105, f"{rows[2][1]} AKIA{'Q' * 16}", None)]  # the last one holds an invented credential
    extra = "score double, lang_pred string, row_key long, rate string, copy int, component_id int"
    docs = spark.createDataFrame([(i, t, lang, "ab"[i % 2], len(t or ""), i / 2, f"p{i}", i, f"r{i}", i, i) for i, t, lang in rows],
                                 f"{DOCUMENT}, {extra}")
    docs.write.parquet(f"{tmp_path}/documents.parquet")
    kept = docs
    for name, stage in corpus_pipeline.STAGES[:-1]:
        kept = stage(spark, kept, str(tmp_path))
        assert kept.columns == docs.columns, name
        assert all((r.score, r.lang_pred, r.row_key, r.rate, r.copy, r.component_id)
                   == (r.doc_id / 2, f"p{r.doc_id}", r.doc_id, f"r{r.doc_id}", r.doc_id, r.doc_id) for r in kept.collect()), name
    packed = corpus_pipeline.run(spark, str(tmp_path)).collect()
    # Of two sources of equal size, the first gives up a third of its words: about 20 of its 30 documents stay.
    assert {r.doc_id for r in packed} >= {*range(1, 60, 2)} and {r.doc_id for r in packed} <= {*range(60)}
    assert 14 <= len({r.doc_id for r in packed if r.doc_id % 2 == 0}) <= 26
    for sequence in {r.sequence_id for r in packed}:
        pieces = sorted((r.offset, r.length) for r in packed if r.sequence_id == sequence)
        assert pieces[0][0] == 0 and all(a + n == b for (a, n), (b, _) in zip(pieces, pieces[1:]))


def test_all_stages_take_an_empty_table(spark, tmp_path):
    spark.createDataFrame([], DOCUMENT).write.parquet(f"{tmp_path}/documents.parquet")
    assert corpus_pipeline.run(spark, str(tmp_path)).count() == 0

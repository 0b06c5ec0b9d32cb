"""Held-out accuracy on invented sentences, and texts that have no language."""

import random

import numpy as np
from pyspark.sql import functions as F

from hubsat.llm.language_id import LanguageModel, identify_languages, term_counts

WORDS = {"en": "the of and with house garden water thing".split(), "de": "der und nicht Haus Gärten Wasser über schön".split(), "fr": "le une être très maison château eau déjà".split()}


def test_held_out_accuracy_and_odd_texts(spark):
    draw = random.Random(4)
    rows = [(n, " ".join(draw.choices(WORDS[lang], k=draw.randint(3, 30))), lang) for n, lang in enumerate(list(WORDS) * 60)]
    odd = [(900, None, "en"), (901, "", None), (902, "12 34 !?", "fr"), (903, "the garden " * 20_000, None), (904, "中文", None)]
    docs = spark.createDataFrame(rows + odd, "doc_id long, text string, lang string")
    found = {r.doc_id: r for r in identify_languages(docs, F.col("doc_id") % 5 != 1, per_language=40).collect()}
    assert len(found) == len(rows) + len(odd) and all(0 <= r.score <= 1 for r in found.values())
    wrong = [n for n, _, lang in rows if n % 5 == 1 and found[n].lang_pred != lang]
    assert len(wrong) <= 1
    assert [found[n].lang_pred for n in (900, 901, 902, 903)] == ["und", "und", "und", "en"]
    assert found[904].lang_pred in WORDS and found[904].far


def test_without_training_rows(make_docs):
    assert {r.lang_pred for r in identify_languages(make_docs(["some text"]), F.lit(True)).collect()} == {"und"}


def test_texts_of_a_language_left_out_of_the_fit_are_far():
    draw = random.Random(5)
    own = [(lang, " ".join(draw.choices(WORDS[lang], k=30))) for lang in list(WORDS) * 100]
    other = [" ".join(draw.choices("the of and with hus gaarden vand ting".split(), k=30)) for _ in range(50)]
    model = LanguageModel.fit(term_counts([t for _, t in own]), np.array([lang for lang, _ in own]))
    assert all(model.predict(other)[2])
    assert sum(model.predict([t for _, t in own])[2]) <= 9

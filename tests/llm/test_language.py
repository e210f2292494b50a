"""Language ids on texts made up of the syllables of invented languages."""

import random

import numpy as np

from zipcontours.llm.language import language_of, learn_languages, ngram_counts

SYLLABLES = {"aa": ["tha", "ing", "ond", "er"], "bb": ["ció", "ñez", "que", "ar"], "cc": ["ßer", "ung", "äch", "ond"]}


def text(rng, lang, n):
    return " ".join("".join(rng.choices(SYLLABLES[lang], k=rng.randint(1, 3))) for _ in range(n))


def rows_of(seed, n):
    rng = random.Random(seed)
    return [(i, text(rng, lang, rng.randint(3, 60)), lang, "other") for i, lang in enumerate(rng.choices(list(SYLLABLES), k=n))]


def test_held_out_texts_get_their_language(spark):
    schema = "doc_id long, text string, lang string, score string"
    odd = [(0, None, "aa", ""), (1, "", "bb", ""), (2, "12 %", "cc", ""), (3, "thaing", None, ""), (4, "漢字", None, ""), (5, "thaing ond " * 200_000, None, "")]
    learned = learn_languages(spark.createDataFrame(rows_of(1, 600) + odd[:4], schema), sample=50)
    assert {n: learned.names.count(n) for n in SYLLABLES} == {"aa": 4, "bb": 4, "cc": 4}
    tested = spark.createDataFrame(rows_of(2, 300), schema)
    told = tested.select("lang", language_of(tested["text"], learned).alias("told")).collect()
    assert sum(r["lang"] == r["told"]["lang"] for r in told) >= 297
    assert all(0 < r["told"]["score"] <= 1 for r in told)
    docs = spark.createDataFrame(odd, schema)
    told = [r["told"] for r in docs.orderBy("doc_id").select(language_of(docs["text"], learned).alias("told")).collect()]
    assert [t["lang"] for t in told[:4]] == ["und", "und", "und", "aa"] and told[4]["lang"] in SYLLABLES and told[5]["lang"] == "aa"
    far = docs.orderBy("doc_id").select(language_of(docs["text"], learned, max_distance=0.9).alias("told")).collect()
    assert far[4]["told"]["lang"] == "und" and far[3]["told"]["lang"] == "aa"


def test_nothing_to_learn_from(spark):
    docs = spark.createDataFrame([(1, "a text", None), (2, None, "aa")], "doc_id long, text string, lang string")
    learned = learn_languages(docs)
    assert {r[0]["lang"] for r in docs.select(language_of(docs["text"], learned)).collect()} == {"und"}


def test_case_digits_and_runs_of_spaces_make_no_difference():
    assert np.array_equal(ngram_counts("Ab  1 cÉ."), ngram_counts("AB cé"))

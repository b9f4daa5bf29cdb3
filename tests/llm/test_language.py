"""Language identification tests using a reference n-gram naive Bayes and held-out documents."""

import math
import re
import zlib
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql.functions import col, lit, when
from pytest import approx

from gridload.llm import jobs
from gridload.llm.language import (
    NgramCounter,
    NgramFeatures,
    identify_languages,
    model_from_table,
    model_to_table,
    train_language_model,
    identify_languages_with_margin,
)
from gridload.sources.store import publish_table
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    collect_by_id,
    documents,
    create_df,
    get_physical_plan,
    generate_text,
    read_sample_rows,
)
from tests.support import collect_sorted_rows

# Synthetic training sentences.
EXAMPLES = [
    ("en", "The weather is fine, and the children are playing in the garden."),
    ("en", "Which of these books would you like to read?"),
    ("de", "Das Wetter ist schön, und die Kinder spielen im Garten."),
    ("el", "Ο καιρός είναι καλός και τα παιδιά παίζουν στον κήπο."),
    ("zh", "天气很好，孩子们在花园里玩。"),
]


def create_labelled_df(spark, rows):
    return create_df(spark, rows, "lang string, text string").withColumn(
        "cell", lit("mine")
    )


def count_ngrams(text):
    normalized = " ".join(["", *re.findall(r"[^\W\d_]+", text.lower()), ""])
    return Counter(
        normalized[i : i + n]
        for n in range(1, 5)
        for i in range(len(normalized) - n + 1)
    )


def predict_naive_bayes(examples, text, n_buckets):
    """Return the most likely language and its temperature-scaled posterior, without hashing."""
    log_joint = {}
    for lang, n_texts in sorted(Counter(lang for lang, _ in examples).items()):
        ngram_counts = sum(
            (count_ngrams(example) for label, example in examples if label == lang),
            Counter(),
        )
        smoothed_total = ngram_counts.total() + 0.1 * n_buckets
        terms = (
            n * math.log((ngram_counts[ngram] + 0.1) / smoothed_total)
            for ngram, n in count_ngrams(text).items()
        )
        log_joint[lang] = math.log(n_texts / len(examples)) + sum(terms)
    best_lang = max(log_joint, key=log_joint.get)
    return best_lang, 1 / sum(
        math.exp((log_prob - log_joint[best_lang]) / 10)
        for log_prob in log_joint.values()
    )


def test_predictions_match_reference_naive_bayes(spark):
    examples = [*EXAMPLES, EXAMPLES[2]]
    ignored = [(None, "no label"), ("xx", None), ("xx", "12 345 !")]
    texts = [
        "the BOOKS",
        "die Kinder, 2 Gärten",
        "τα παιδιά",
        "花园",
        "in",
        "Garten garden",
        "q",
    ]
    model = train_language_model(
        create_labelled_df(spark, examples + ignored), NgramFeatures(bits=21)
    )
    assert model.languages == ("de", "el", "en", "zh")
    predictions = identify_languages(documents(spark, texts, "lang", "score"), model)
    assert "Exchange" not in get_physical_plan(predictions)
    expected = enumerate(predict_naive_bayes(examples, text, 2**21) for text in texts)
    assert collect_sorted_rows(predictions) == [
        (n, lang, approx(score, rel=1e-4)) for n, (lang, score) in expected
    ]


def test_ngram_counts_are_independent_of_batching():
    def count_buckets(texts):
        totals = np.zeros((len(texts), 2**10), np.int64)
        for text_indices, buckets, counts in NgramCounter(NgramFeatures(bits=10)).count(
            pa.array(texts)
        ):
            np.add.at(totals, (text_indices, buckets), counts)
        return totals

    texts = [
        generate_text(1, 9000),
        *EDGE_CASE_TEXTS[1:],
        *(generate_text(n, n) for n in range(200)),
    ]
    batch_counts = count_buckets(texts)
    assert (
        batch_counts == np.concatenate([count_buckets([text]) for text in texts])
    ).all()
    assert batch_counts[0].sum() == count_ngrams(texts[0]).total()
    # Move the character block boundary through every position in and around the short texts.
    for n_letters in range(2**14 - 12, 2**14 + 3):
        texts = ["x" * n_letters, "", "abc"]
        assert (count_buckets(texts)[1:] == count_buckets(texts[1:])).all()
        assert count_buckets(texts).sum(axis=1).tolist() == [
            count_ngrams(text).total() for text in texts
        ]


def test_only_texts_without_letters_are_undetermined(spark):
    texts = [*EDGE_CASE_TEXTS, "12 345", "́ 😀", "²Ⅷ"]
    model = train_language_model(create_labelled_df(spark, EXAMPLES))
    predictions = collect_by_id(identify_languages(documents(spark, texts), model))
    for doc_id, text in enumerate(texts):
        lang = predictions[doc_id]["lang_pred"]
        score = predictions[doc_id]["score"]
        if any(map(str.isalpha, text or "")):
            assert lang in model.languages and 0.25 <= score <= 1
        else:
            assert (lang, score) == ("und", 0)


def test_long_text_is_classified_without_truncation(spark):
    text = f"{EXAMPLES[0][1]} " * 10_000 + f"{EXAMPLES[2][1]} " * 30_000
    model = train_language_model(create_labelled_df(spark, EXAMPLES))
    assert collect_sorted_rows(identify_languages(documents(spark, [text]), model)) == [
        (0, "de", 1.0)
    ]


def test_ties_break_alphabetically_for_every_duplicate_row(spark):
    model = train_language_model(
        create_labelled_df(spark, [("nn", "hei"), ("nb", "hei")])
    )
    docs = create_df(spark, [(None, "hei")] * 2, "doc_id long, text string")
    assert (
        collect_sorted_rows(identify_languages(docs, model)) == [(None, "nb", 0.5)] * 2
    )


def test_empty_model_predicts_undetermined_and_empty_input_returns_no_rows(spark):
    model = train_language_model(create_labelled_df(spark, []))
    assert collect_sorted_rows(
        identify_languages(documents(spark, ["text"]), model)
    ) == [(0, "und", 0.0)]
    assert identify_languages(documents(spark, []), model).collect() == []


def test_training_rejects_model_too_large_to_broadcast(spark):
    with pytest.raises(ValueError, match="fewer bits"):
        train_language_model(
            create_labelled_df(spark, [(f"l{n}", "text") for n in range(121)])
        )


def test_held_out_documents_are_classified_without_label_leakage(
    spark, sample_dir, tmp_path
):
    rows = read_sample_rows(sample_dir)
    predictions = collect_by_id(jobs.document_languages(spark, sample_dir))
    held_out = [row for row in rows if zlib.crc32(str(row["doc_id"]).encode()) % 3 == 1]
    held_out_ids = [row["doc_id"] for row in held_out]
    assert {doc_id for doc_id, row in predictions.items() if row["held_out"]} == set(
        held_out_ids
    )
    assert (
        np.mean(
            [predictions[row["doc_id"]]["lang_pred"] == row["lang"] for row in held_out]
        )
        >= 0.97
    )
    mislabelled = when(col("doc_id").isin(held_out_ids), "xx").otherwise(col("lang"))
    docs = jobs.load_table(spark, sample_dir).withColumn("lang", mislabelled)
    docs.repartition(3).write.parquet(f"{tmp_path}/documents.parquet")
    assert collect_by_id(jobs.document_languages(spark, str(tmp_path))) == predictions


def test_margin_is_length_invariant_and_low_for_mixed_or_unknown_languages(spark):
    english = f"{EXAMPLES[0][1]} "
    german = f"{EXAMPLES[2][1]} "
    texts = [
        german * 10,
        german * 1000,
        german * 600 + english * 400,
        "погода " * 1000,
        None,
    ]
    model = train_language_model(create_labelled_df(spark, EXAMPLES))
    predictions = identify_languages_with_margin(
        documents(spark, texts, "margin", "runner_up"), model
    )
    short, long, mixed, unknown, missing = predictions.orderBy("doc_id").collect()
    assert short.margin == approx(long.margin, rel=0.01)
    assert (mixed.lang_pred, mixed.score) == predict_naive_bayes(
        EXAMPLES, texts[2], 2**17
    )
    assert ({mixed.lang_pred, mixed.runner_up}, mixed.score) == ({"de", "en"}, 1.0)
    assert 0 <= unknown.margin < mixed.margin < long.margin / 3
    assert missing[1:] == ("und", 0.0, None, None)


def test_margin_matches_naive_bayes_log_odds_per_ngram(spark):
    examples, text = EXAMPLES[:3], "Garten garden"
    model = train_language_model(
        create_labelled_df(spark, examples), NgramFeatures(bits=21)
    )
    _, score = predict_naive_bayes(examples, text, 2**21)
    margin = 10 * math.log(score / (1 - score)) / count_ngrams(text).total()
    assert identify_languages_with_margin(
        documents(spark, [text]), model
    ).first().margin == approx(margin, 1e-4)


def test_saved_model_matches_in_memory_model_on_new_corpus(spark, tmp_path):
    examples = create_labelled_df(spark, EXAMPLES)
    docs = documents(spark, [*EDGE_CASE_TEXTS, "die Kinder"])
    examples.write.parquet(f"{tmp_path}/labelled/documents.parquet")
    docs.write.parquet(f"{tmp_path}/other/documents.parquet")
    publish_table(
        jobs.language_model(spark, f"{tmp_path}/labelled"),
        str(tmp_path),
        "language_model",
    )
    predictions = jobs.label_languages(
        spark, f"{tmp_path}/other", model_dir=str(tmp_path)
    )
    assert collect_sorted_rows(predictions) == collect_sorted_rows(
        identify_languages_with_margin(docs, train_language_model(examples))
    )


def test_model_from_table_accepts_language_subset_and_rejects_duplicates(spark):
    table = model_to_table(
        spark,
        train_language_model(create_labelled_df(spark, EXAMPLES), NgramFeatures(2, 8)),
    )
    for lang, expected in (("el", ("el", 1.0)), ("none", ("und", 0.0))):
        model = model_from_table(table.filter(col("lang") == lang))
        predictions = identify_languages_with_margin(
            documents(spark, ["die Kinder"]), model
        )
        assert collect_sorted_rows(predictions) == [(0, *expected, None, None)]
    with pytest.raises(ValueError, match="more than one model"):
        model_from_table(table.union(table))

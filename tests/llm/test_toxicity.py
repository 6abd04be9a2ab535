"""Test the toxicity classifier on held-out labels, misspellings and edge-case rows."""

import random
import string

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from epitally.llm import jobs, recipe
from epitally.llm.corpus import read_corpus_table
from epitally.llm.subwords import SubwordBags
from epitally.llm.toxicity import ToxicityTrainer
from epitally.session import create_small_dataframe
from tests.llm.texts import collect_by_id, make_documents, replace_random_words, words

# Synthetic insults used as toxic terms in these tests.
INSULTS = ("blunderwump", "snargleface", "grobnoxious")
RARE_INSULT = "quizzlepox"

LABEL_SCHEMA = "doc_id BIGINT, toxic INT"


def make_sentence(rng, *extra_words):
    filler = ("".join(rng.choices(string.ascii_lowercase, k=5)) for _ in range(20))
    return " ".join([*filler, *extra_words])


def make_labelled_examples(rng):
    labels = [int(i % 4 == 0) for i in range(400)]
    return [
        (make_sentence(rng, *rng.sample(INSULTS, toxic)), toxic) for toxic in labels
    ]


def make_toxic_near_duplicates(rng, count, length):
    original = words(rng, length)
    return [
        (" ".join([*replace_random_words(rng, original, 2), INSULTS[0]]), 1)
        for _ in range(count)
    ]


def fitted(spark, examples):
    texts, labels = zip(*examples)
    labels_df = create_small_dataframe(spark, enumerate(labels), LABEL_SCHEMA)
    return ToxicityTrainer().fit(make_documents(spark, texts), labels_df)


def score_texts(spark, model, texts):
    return [
        row.score for row in sorted(model.score(make_documents(spark, texts)).collect())
    ]


@pytest.fixture(scope="module")
def model(spark):
    rng = random.Random(0)
    labels = [(doc_id, int(doc_id % 4 == 0)) for doc_id in range(400)]
    texts = [make_sentence(rng, *rng.sample(INSULTS, toxic)) for _, toxic in labels]
    invalid_labels = [(None, 1), (1, None), (2, 7), (999, 1)]
    return ToxicityTrainer().fit(
        make_documents(spark, texts),
        create_small_dataframe(spark, labels + invalid_labels, LABEL_SCHEMA),
    )


def test_subwords_include_ngrams_and_full_word_ignoring_case_and_punctuation():
    bags = SubwordBags(pa.array(["where", "Where, WHERE?", "", "é", "..."]))
    assert bags.sums().tolist() == [15, 30, 0, 2, 0]
    assert len(np.unique(bags.subwords)) == 17


def test_detects_unseen_misspellings(spark, model):
    rng = random.Random(1)
    misspelt = [
        make_sentence(rng, word)
        for word in ("Blunderwumps!", "snarglefacce", "grobnoxiouss")
    ]
    actual = collect_by_id(
        model.score(
            make_documents(spark, misspelt + [make_sentence(rng) for _ in range(20)])
        )
    )
    assert [doc_id for doc_id in sorted(actual) if actual[doc_id].score >= 0.7] == [
        0,
        1,
        2,
    ]


def test_detects_insults_when_trained_with_long_toxic_near_duplicates(spark):
    rng = random.Random(2)
    model = fitted(
        spark, make_labelled_examples(rng) + make_toxic_near_duplicates(rng, 100, 1500)
    )
    texts = [make_sentence(rng, word) for word in INSULTS] + [
        make_sentence(rng) for _ in range(20)
    ]
    assert [score >= 0.7 for score in score_texts(spark, model, texts)] == [
        True
    ] * 3 + [False] * 20


def test_detects_rare_insult_when_trained_with_many_near_duplicates(spark):
    rng = random.Random(3)
    rare_examples = [(make_sentence(rng, RARE_INSULT), 1) for _ in range(6)]
    model = fitted(
        spark,
        make_labelled_examples(rng)
        + rare_examples
        + make_toxic_near_duplicates(rng, 200, 300),
    )
    texts = [make_sentence(rng, RARE_INSULT)] + [make_sentence(rng) for _ in range(20)]
    assert [score >= 0.7 for score in score_texts(spark, model, texts)] == [True] + [
        False
    ] * 20


def test_words_with_low_support_or_lift_still_affect_score(spark):
    rng = random.Random(4)
    labelled_words = [(RARE_INSULT, 1)] + [
        ("grumpy", 1),
        ("grumpy", 0),
        ("kindly", 0),
    ] * 20
    extra_examples = [
        (make_sentence(rng, word), toxic) for word, toxic in labelled_words
    ]
    model = fitted(spark, make_labelled_examples(rng) + extra_examples)
    benign, baseline, mild, rare = score_texts(
        spark, model, ["kindly", "", "grumpy", RARE_INSULT]
    )
    assert benign < baseline < min(mild, rare)


def test_edge_case_rows_are_scored_on_full_text(spark, model):
    long_text = "calm words " * 200_000 + "blunderwump " * 60_000
    docs_df = make_documents(
        spark,
        [None, "", "?!", "calm", "calm", long_text, INSULTS[0]],
        [0, 1, 2, 3, 3, 4, None],
    )
    scores = [row.score for row in model.score(docs_df).collect()]
    assert len(scores) == 7 and all(0 <= score <= 1 for score in scores)
    non_toxic_df = model.drop_toxic(docs_df, 0.7)
    assert non_toxic_df.dtypes == docs_df.dtypes
    assert sorted(row.doc_id for row in non_toxic_df.collect()) == [0, 1, 2, 3, 3]


def test_score_is_one_half_without_training_data(spark):
    empty_model = ToxicityTrainer().fit(
        make_documents(spark, []), create_small_dataframe(spark, [], LABEL_SCHEMA)
    )
    assert empty_model.score(make_documents(spark, [])).collect() == []
    assert empty_model.score(make_documents(spark, ["any text"])).collect() == [
        (0, 0.5)
    ]


def test_job_meets_recall_and_precision_targets_on_held_out_labels(spark, data_root):
    data_dir = str(data_root / "sf0.1")
    actual = collect_by_id(jobs.toxicity_scores(spark, data_dir))
    labels = pq.read_table(f"{data_dir}/labels.parquet").to_pylist()
    pairs = [
        (actual[r["doc_id"]].predicted, r["toxic"])
        for r in labels
        if actual[r["doc_id"]].held_out
    ]
    true_positives = pairs.count((1, 1))
    assert true_positives / (true_positives + pairs.count((1, 0))) >= 0.95
    assert true_positives / (true_positives + pairs.count((0, 1))) >= 0.85


def test_held_out_labels_do_not_leak_into_training(spark, small_dir):
    docs_df, labels_df = (
        read_corpus_table(spark, small_dir, name) for name in ("documents", "labels")
    )
    flipped_df = labels_df.withColumn(
        "toxic", F.abs(col("toxic") - recipe.held_out().cast("int"))
    )
    models = [
        recipe.fit_toxicity(docs_df, df).softmax for df in (labels_df, flipped_df)
    ]
    assert np.array_equal(models[0].embeddings, models[1].embeddings)

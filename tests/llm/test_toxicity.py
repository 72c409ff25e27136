"""Tests for toxicity scoring. All insults, whether real or invented words, are synthetic test data."""

import random

import numpy as np
import pyarrow as pa
import pytest

from churnkeel.llm.queries import toxicity_scores
from churnkeel.llm.toxicity import fit_toxicity
from churnkeel.llm.toxicity_features import FEATURES, Featurizer
from tests.llm.support import (
    assert_colliding_columns_preserved,
    documents,
    make_random_text,
    make_frame,
    with_colliding_columns,
)
from tests.support import read_pandas


def labels(spark, rows):
    return make_frame(spark, rows, doc_id="bigint", toxic="int")


def test_features_match_hand_computed_values():
    texts = pa.array(
        ["YOU are an 1d10t, a zork!! so stuuupid", "you", "idiot", None, " "]
    )
    toxic, pronoun, insult, *empty = (
        dict(zip(FEATURES, row)) for row in Featurizer({"zork": 0.5})(texts)
    )
    assert (
        toxic["seed_density"],
        toxic["word_density"],
        toxic["word_strong_terms"],
    ) == (2 / 8, 2.5 / 8, 2)
    assert (
        toxic["capitals_rate"],
        toxic["punctuation_rate"],
        toxic["obfuscation_rate"],
    ) == (1 / 8, 1 / 8, 2 / 8)
    assert [
        features["second_person_proximity"] for features in (toxic, pronoun, insult)
    ] == [1 / 3, 0, 0]
    assert {value for features in empty for value in features.values()} == {0}


def test_model_learns_new_terms_and_targeted_insults_and_is_calibrated_on_held_out_rows(
    spark,
):
    rng = random.Random(1)
    toxic_rates = {
        "": 0.0,
        "take the trash out": 0.0,
        "you trash": 1.0,
        "zorkel": 1.0,
        "WHAT?! WHY?!": 0.3,
    }
    phrases = rng.choices(list(toxic_rates), [6, 1, 1, 1, 2], k=3000)
    texts = [
        f"{rng.choice(['', 'you'])} {make_random_text(rng, rng.randint(9, 90))} {phrase}"
        for phrase in phrases
    ]
    docs = documents(spark, enumerate(texts))
    model = fit_toxicity(
        docs,
        labels(
            spark,
            [(i, int(rng.random() < toxic_rates[phrases[i]])) for i in range(2400)],
        ),
    )
    scores = model.score(docs.where("doc_id >= 2400")).collect()
    for phrase, rate in toxic_rates.items():
        assert np.mean(
            [row.score for row in scores if phrases[row.doc_id] == phrase]
        ) == pytest.approx(rate, abs=0.1)

    rows = [
        (None, None),
        (1, ""),
        (1, ""),
        (2, f"{make_random_text(rng, 200_000, (8, 9))} zorkel"),
    ]
    edge_cases = (
        model.score(with_colliding_columns(documents(spark, rows)))
        .orderBy("doc_id")
        .collect()
    )
    assert (
        0
        <= edge_cases[0].score
        == edge_cases[1].score
        == edge_cases[2].score
        < 0.5
        < edge_cases[3].score
        <= 1
    )
    assert_colliding_columns_preserved(edge_cases)
    assert model.score(documents(spark, [])).isEmpty()


@pytest.mark.parametrize(
    "given, score",
    [([], 0), ([(1, None), (None, 1), (2, 7)], 0), ([(1, 1), (1, 1), (9, 0)], 1)],
)
def test_falls_back_to_base_rate_when_a_class_is_missing(spark, given, score):
    docs = documents(spark, [(1, None), (2, "b"), (None, "c")])
    assert [
        row.score
        for row in fit_toxicity(docs, labels(spark, given)).score(docs).collect()
    ] == [score] * 3


def test_fits_with_only_two_labels(spark):
    docs = documents(spark, [(1, None), (2, "idiot")])
    scored_df = (
        fit_toxicity(docs, labels(spark, [(1, 0), (2, 1)]), trees=2)
        .score(docs)
        .orderBy("doc_id")
    )
    assert [round(row.score) for row in scored_df.collect()] == [0, 1]


def test_precision_and_recall_on_held_out_sample_documents(spark, data_root):
    data_dir = f"{data_root}/sf0.1"
    held_out = (
        toxicity_scores(spark, data_dir)
        .where("held_out")
        .toPandas()
        .merge(read_pandas(data_dir, "labels"))
    )
    true_positives = (held_out.predicted & held_out.toxic).sum()
    assert (
        true_positives / held_out.toxic.sum() > 0.9
        and true_positives / held_out.predicted.sum() > 0.9
    )

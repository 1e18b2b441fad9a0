"""Tests that the toxicity model generalizes to unseen text and computes its features correctly."""

import random

import numpy as np
import pyarrow as pa
import pytest

from keelson.llm.corpus import read_labels
from keelson.llm.queries import toxicity_scores
from keelson.llm.toxicity import ToxicityModel, fit_toxicity
from keelson.llm.toxicity_features import FEATURES, Lexicon, extract_features
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    assert_passed_through,
    documents,
    make_prose,
    with_conflicting_columns,
)
from tests.support import make_df

pytestmark = pytest.mark.concurrent

LABEL_SCHEMA = "doc_id long, toxic int"


def add_synthetic_slurs(rng, text):
    """Replace random words with synthetic slurs built from a fixed stem and a random suffix."""
    words = text.split(" ")
    for index in rng.sample(range(len(words)), len(words) // 15 + 1):
        words[index] = "xugg" + "".join(rng.choices("abcdefgh", k=4))
    return " ".join(words)


@pytest.fixture(scope="module")
def model(spark):
    rng = random.Random(10)
    texts = [make_prose(rng, 4) for _ in range(200)]
    rows = [
        (n, add_synthetic_slurs(rng, text) if n % 5 == 0 else text)
        for n, text in enumerate(texts)
    ]
    labels = [(n, int(n % 5 == 0)) for n in range(200)]
    rows += [rows[0], (None, "no id"), (200, None)]
    labels += [(0, 0), (None, 1), (1, None), (200, 0), (999, 1)]
    return fit_toxicity(
        with_conflicting_columns(documents(spark, rows)),
        make_df(spark, labels, LABEL_SCHEMA),
    )


def test_detects_unseen_variants_of_learned_stem_at_any_text_length(spark, model):
    rng = random.Random(11)
    clean = [
        *EDGE_CASE_TEXTS,
        *(make_prose(rng, num_lines) for num_lines in (2, 4, 4, 3000)),
    ]
    toxic = [
        add_synthetic_slurs(rng, make_prose(rng, num_lines))
        for num_lines in (2, 4, 4, 3000)
    ]
    rows = [(0, text) for text in clean] + [(None, text) for text in toxic * 2]

    scored = model.score(with_conflicting_columns(documents(spark, rows))).collect()

    assert len(scored) == len(rows)
    assert all(0.7 <= row.toxicity <= 1 for row in scored if row.doc_id is None)
    assert all(0 <= row.toxicity < 0.3 for row in scored if row.doc_id == 0)
    assert_passed_through(scored, "toxicity")


def test_filter_keeps_clean_rows_unchanged(spark, model):
    docs = with_conflicting_columns(
        documents(spark, [(1, "kalo mine"), (2, "kalo xuggaaab mine xuggbbba")])
    )

    assert model.without_toxic(docs).collect() == docs.where("doc_id = 1").collect()
    assert model.without_toxic(docs.limit(0)).collect() == []


def test_save_and_load_preserves_scores(spark, model, tmp_path):
    docs = documents(spark, [(1, "kalo mine"), (2, "kalo xuggaaab mine xuggbbba")])

    for name, fitted in {"trees": model, "constant": ToxicityModel(1.0)}.items():
        fitted.save(spark, tmp_path / name)
        loaded = ToxicityModel.load(spark, tmp_path / name)

        assert loaded.score(docs).collect() == fitted.score(docs).collect()


@pytest.mark.parametrize("labels, score", [([], 0), ([(1, 0)], 0), ([(1, 1)], 1)])
def test_predicts_base_rate_when_a_class_is_missing(spark, labels, score):
    docs = documents(spark, [(1, "text"), (2, None)])

    scored = fit_toxicity(docs, make_df(spark, labels, LABEL_SCHEMA)).score(docs)

    assert [row.toxicity for row in scored.collect()] == [score] * 2


def test_fits_with_only_two_examples(spark):
    docs = documents(spark, [(1, "kind words"), (2, "idiot")])

    scored = fit_toxicity(docs, make_df(spark, [(1, 0), (2, 1)], LABEL_SCHEMA)).score(
        docs
    )

    clean, toxic = sorted(scored.collect())
    assert 0 <= clean.toxicity < toxic.toxicity <= 1


def test_extracts_features_from_short_texts():
    # The insults and their obfuscated spellings are synthetic test data.
    texts = [
        "You are an 1d10t!!",
        "stuuuupid a b c d e f you",
        "idiot HELLO xuggle? I",
        "",
    ]
    lexicon = Lexicon(pa.array(["xugg ", "hello"]), np.array([0.5, 0.8]))

    features = dict(
        zip(FEATURES, extract_features(pa.array(texts), lexicon).T.tolist())
    )

    assert features["insult_density"] == [1 / 4, 1 / 8, 1 / 4, 0]
    assert features["obfuscation_rate"] == [1 / 4, 1 / 8, 0, 0]
    assert features["second_person_density"] == [1 / 4, 1 / 8, 0, 0]
    assert features["abuse_near_second_person"] == [1 / 4, 0, 0, 0]
    assert features["capitals_rate"] == [0, 0, 1 / 4, 0]
    assert features["punctuation_rate"] == [2 / 4, 0, 1 / 4, 0]
    assert features["learned_word_density"] == [0, 0, 0.8 / 4, 0]
    assert features["learned_stem_density"] == [0, 0, 0.5 / 4, 0]


def test_held_out_predictions_are_accurate_and_calibrated(spark, large_source):
    scores = toxicity_scores(spark, large_source).where("held_out")

    labeled = scores.join(read_labels(spark, large_source), "doc_id").toPandas()

    # Some low-quality texts are labeled toxic even though they no longer contain abusive words.
    assert (
        labeled.predicted[(labeled.toxic == 1) & (labeled.quality == 1)].mean() >= 0.98
    )
    assert labeled.predicted[labeled.toxic == 1].mean() >= 0.93
    assert labeled.predicted[labeled.toxic == 0].mean() <= 0.005
    assert ((labeled.score - labeled.toxic) ** 2).mean() <= 0.01

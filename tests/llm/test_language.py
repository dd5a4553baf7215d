import math
import re
from collections import Counter

import pytest

from cellgauge.llm.corpus import read_corpus_table
from cellgauge.llm.language import (
    BUCKET_BITS,
    fit_language_model,
    identify_languages,
    filter_by_language,
)
from tests.llm.corpora import documents, collect_in_order, make_indexed_documents

LABELLED_SAMPLES = [
    (
        "en",
        "The weather is fine, and the children are playing in the garden with their friends.",
    ),
    ("en", "What would you think of this?"),
    (
        "de",
        "Das Wetter ist schön, und die Kinder spielen mit ihren Freunden im Garten.",
    ),
    ("ru", "Погода хорошая, и дети играют в саду со своими друзьями."),
]


def make_labelled_df(spark, pairs: list[tuple]):
    return spark.createDataFrame(pairs, "lang string, text string")


@pytest.fixture(scope="module")
def model(spark):
    return fit_language_model(
        make_labelled_df(spark, [*LABELLED_SAMPLES, (None, "unlabelled"), ("fr", None)])
    )


def count_char_ngrams(text: str) -> Counter:
    padded = " " + " ".join(re.findall(r"[^\W\d_]+", text.lower())) + " "
    return Counter(
        padded[pos : pos + n] for n in (1, 2, 3) for pos in range(len(padded) - n + 1)
    )


def test_scores_match_unhashed_naive_bayes(spark, model):
    counts = {
        lang: sum(
            (
                count_char_ngrams(text)
                for label, text in LABELLED_SAMPLES
                if label == lang
            ),
            Counter(),
        )
        for lang, _ in LABELLED_SAMPLES
    }
    vocabulary = set().union(*counts.values())
    priors = Counter(lang for lang, _ in LABELLED_SAMPLES)
    docs = make_indexed_documents(
        spark, [(1, "in"), (2, "Gar-ten 12"), (3, "her"), (4, "A")]
    )
    for row in collect_in_order(identify_languages(docs, model)):
        scores = {lang: float(prior) for lang, prior in priors.items()}
        for lang in scores:
            for ngram in (
                ngram
                for ngram in count_char_ngrams(row["text"]).elements()
                if ngram in vocabulary
            ):
                scores[lang] *= math.cbrt(
                    (counts[lang][ngram] + 0.1)
                    / (counts[lang].total() + 0.1 * 2**BUCKET_BITS)
                )
        assert row["lang_pred"] == max(scores, key=scores.get)
        assert row["score"] == pytest.approx(
            max(scores.values()) / sum(scores.values()), abs=1e-4
        )


def test_lang_fit_is_mean_bits_saved_including_unseen_ngrams(spark, model):
    train_counts = count_char_ngrams(LABELLED_SAMPLES[2][1])
    row = identify_languages(documents(spark, [(1, "Kinder 東京")]), model).first()
    smoothed_total = train_counts.total() + 0.1 * 2**BUCKET_BITS
    ngrams = list(count_char_ngrams(row.text).elements())
    bits_saved = sum(
        math.log2((train_counts[ngram] + 0.1) / smoothed_total) + BUCKET_BITS
        for ngram in ngrams
    )
    assert (row.lang_pred, row.lang_fit) == (
        "de",
        pytest.approx(bits_saved / len(ngrams), abs=1e-4),
    )


def test_filter_rejects_unknown_languages_and_keeps_held_out_documents(
    spark, sample_dir
):
    docs = read_corpus_table(spark, sample_dir, "documents")
    trained_model = fit_language_model(docs.where("doc_id % 2 = 0"))
    held_out = docs.where("doc_id % 2 = 1")
    # The last sample is synthetic gibberish.
    out_of_distribution = [
        LABELLED_SAMPLES[3][1],
        "東京は日本の首都です",
        "Ο καιρός είναι καλός σήμερα",
        "qwxz jkqv zzxq wwkj",
    ]
    assert (
        filter_by_language(
            documents(spark, list(enumerate(out_of_distribution))),
            trained_model,
            min_score=0,
        ).count()
        == 0
    )
    assert (
        filter_by_language(held_out, trained_model).count()
        == filter_by_language(held_out, trained_model, min_fit=-math.inf).count()
    )


def test_texts_without_letters_are_undetermined_and_long_texts_are_not_truncated(
    spark, model
):
    long_text = "the children are playing " * 200 + "die Kinder spielen " * 50_000
    rows = [
        (1, None),
        (2, ""),
        (3, "12 ½ ... 🙂 \0"),
        (None, "ДЕТИ В САДУ"),
        (5, long_text),
        (6, "東京"),
    ]
    results = collect_in_order(
        identify_languages(make_indexed_documents(spark, rows), model)
    )
    assert [row["lang_pred"] for row in results] == [
        "und",
        "und",
        "und",
        "ru",
        "de",
        "en",
    ]
    assert [row["score"] for row in results[:3]] == [0, 0, 0]


def test_filter_keeps_requested_languages(spark, model):
    docs = documents(
        spark, [(1, "their friends"), (2, "ihren Freunden"), (3, None), (4, "123")]
    )
    assert sorted(row.doc_id for row in filter_by_language(docs, model).collect()) == [
        1,
        2,
    ]
    assert [
        row.doc_id for row in filter_by_language(docs, model, ["de"]).collect()
    ] == [2]


@pytest.mark.parametrize(
    "pairs, wanted", [([], ("und", 0)), ([("b", "same"), ("a", "same")], ("a", 0.5))]
)
def test_handles_empty_training_set_and_tied_scores(spark, pairs, wanted):
    row = identify_languages(
        documents(spark, [(1, "same")]),
        fit_language_model(make_labelled_df(spark, pairs)),
    ).first()
    assert (row.lang_pred, row.score) == wanted

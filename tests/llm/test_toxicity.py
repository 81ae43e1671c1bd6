"""The lexicon matches obfuscated terms, respects exceptions, and is learned from training labels only."""

import math
import random
import zlib

import numpy as np
import pytest
from pyspark.sql import functions as F

from holdfast.llm import queries
from holdfast.llm.columns import fold_number
from holdfast.llm.lexicon import Lexicon, Matcher, fold
from holdfast.llm.tables import read_table
from holdfast.llm.toxicity import TOXICITY_THRESHOLD, learn_lexicon, score_toxicity
from holdfast.sources.literal import literal_frame
from tests.comparison import collect_by_key, pairwise_auc, collect_rows
from tests.llm.corpus import (
    make_corpus_df,
    sort_rows,
    make_edge_case_rows,
    generate_text,
    read_parquet_rows,
    with_conflicting_columns,
)


def make_labels_df(spark, rows):
    return literal_frame(spark, rows, "doc_id bigint, toxic int")


# The insults in this file are synthetic test data.
@pytest.mark.parametrize(
    ("text", "terms"),
    [
        ("You IDIOT!", ["idiot"]),
        ("1d10t, іdіоt, ｉｄｉｏｔ, id\u200biot, 𝐢𝐝𝐢𝐨𝐭, idiot$$$", ["idiot"] * 6),
        ("1o$3r losers", ["loser*"] * 2),
        ("idiots ldiot closer ioser 10537", []),
        ("tr@sh, and a trash\n can", ["trash"]),
        ("get...lost get lostness", ["get lost"]),
        ("", []),
    ],
)
def test_term_matching(text, terms):
    matcher = Matcher(["idiot", "loser*", "trash", "get lost", "?"], ["trash can"])
    assert [term for _, _, term in matcher.find(fold(text))] == terms


def test_normalization_preserves_numbers_and_accents():
    assert fold("Été: 455 h3ll0") == " été 455 hello "


def test_scores_edge_case_rows(spark):
    lexicon = Lexicon({"idiot": 8.0, "words": 1.0}, bias=-4.0, length_power=0.5)
    rows = [
        *make_edge_case_rows(),
        (200, "idiot a b c"),
        (201, generate_text(9_999, 5) + " idiot"),
    ]
    logits = {5: -4 + 1 / math.sqrt(2), 200: 0, 201: -3.92}
    expected = [
        (doc_id, round(1 / (1 + math.exp(-logits.get(doc_id, -4))), 9))
        for doc_id, _ in rows
    ]
    scored_df = score_toxicity(
        with_conflicting_columns(make_corpus_df(spark, rows)), lexicon
    )
    assert sort_rows(
        scored_df.select("doc_id", F.round("score", 9)).collect()
    ) == sort_rows(expected)


def test_learns_terms_and_exceptions_without_overfitting_to_near_duplicates(spark):
    rng = random.Random(0)

    def pad_with_random_text(phrase):
        return f"{generate_text(20, rng.random())} {phrase} {generate_text(20, rng.random())}"

    toxic = [pad_with_random_text(word) for word in ("trash", "idiot") * 25]
    toxic += [f"idiot bystander {i} {generate_text(9, 1)}" for i in range(30)]
    clean = (
        [pad_with_random_text("") for _ in range(400)]
        + [pad_with_random_text("trash can") for _ in range(8)]
        + [None, ""]
    )
    docs = with_conflicting_columns(make_corpus_df(spark, enumerate(toxic + clean)))
    labels = [(i, int(i < len(toxic))) for i in range(len(toxic + clean))] + [
        (0, 0),
        (None, 1),
        (99, None),
        (98, 7),
    ]
    lexicon = learn_lexicon(
        docs, with_conflicting_columns(make_labels_df(spark, labels))
    )
    test_df = make_corpus_df(
        spark,
        enumerate(
            map(
                pad_with_random_text,
                ["7R4SH", "idiot", "trash can", "bystander", "idiom", ""],
            )
        ),
    )
    flagged_df = score_toxicity(test_df, lexicon).filter(
        F.col("score") >= TOXICITY_THRESHOLD
    )
    assert sorted(collect_rows(flagged_df, "doc_id")) == [(0,), (1,)]


def generate_random_words(count, seed):
    rng = random.Random(seed)
    return ["".join(rng.choices("bcdfghjkmnpqrstvwxz", k=9)) for _ in range(count)]


def train_test_lexicon(spark, toxic, clean):
    labels = [(i, int(i < len(toxic))) for i in range(len(toxic + clean))]
    return learn_lexicon(
        make_corpus_df(spark, enumerate(toxic + clean)), make_labels_df(spark, labels)
    )


def get_flagged_phrases(spark, lexicon, phrases):
    test_df = make_corpus_df(
        spark,
        [(i, f"{generate_text(30, i)} {phrase}") for i, phrase in enumerate(phrases)],
    )
    scores = collect_by_key(score_toxicity(test_df, lexicon), "doc_id", "score")
    return [
        phrase for i, phrase in enumerate(phrases) if scores[i] >= TOXICITY_THRESHOLD
    ]


def test_long_toxic_near_duplicates_count_once_and_do_not_displace_terms(spark):
    words = generate_random_words(3_000, 0)
    near_duplicates = [
        " ".join([*words[:i], "edited", *words[i + 1 :], "idiot"]) for i in range(300)
    ]
    toxic = [
        f"{generate_text(30, 1000 + i)} {word}"
        for i, word in enumerate(("trash", "idiot") * 20)
    ]
    lexicon = train_test_lexicon(
        spark,
        toxic + near_duplicates,
        [generate_text(30, 2000 + i) for i in range(400)],
    )
    assert get_flagged_phrases(
        spark, lexicon, ["trash", "idiot", " ".join(words), ""]
    ) == ["trash", "idiot"]
    assert not lexicon.weights.keys() & set(words)


def test_near_duplicates_with_different_labels_are_both_used_in_training(spark):
    clean = [generate_text(1_000, i) for i in range(40)]
    assert list(
        train_test_lexicon(spark, [f"{text} idiot" for text in clean], clean).weights
    ) == ["idiot"]


def test_thousands_of_terms_are_all_learned(spark):
    insults = generate_random_words(2_100, 1)
    toxic = [f"{i} {insult} {insult} {insult}" for i, insult in enumerate(insults * 4)]
    lexicon = train_test_lexicon(
        spark, toxic, [f"plain text {i}" for i in range(20_000)]
    )
    matcher = Matcher(lexicon.weights)
    assert [insult for insult in insults if not matcher.find(fold(insult))] == []


def test_thousands_of_exceptions_are_all_learned(spark):
    phrases = [f"trash {word}" for word in generate_random_words(2_100, 2)]
    exception_texts = [
        " ".join(random.Random(i).sample(phrases, len(phrases))) for i in range(5)
    ]
    toxic = [f"{generate_text(30, 1000 + i)} trash" for i in range(40)]
    lexicon = train_test_lexicon(
        spark,
        toxic,
        exception_texts + [generate_text(30, 2000 + i) for i in range(400)],
    )
    assert get_flagged_phrases(spark, lexicon, ["trash", *phrases]) == ["trash"]


@pytest.mark.parametrize(
    "known", [[], [(1, 1)], [(1, 1), (2, 0), (3, 0), (4, 0), (5, 0), (6, 0)]]
)
def test_too_few_labels_produce_empty_lexicon(spark, known):
    lexicon = learn_lexicon(
        make_corpus_df(spark, [(i, generate_text(5, i)) for i in range(9)]),
        make_labels_df(spark, known),
    )
    assert (
        not lexicon.weights and lexicon.score(fold("anything"), []) < TOXICITY_THRESHOLD
    )
    assert score_toxicity(make_corpus_df(spark, []), lexicon).collect() == []


def test_held_out_labels_do_not_leak_into_training(spark, sample_dir, tmp_path):
    flipped_label = F.when(fold_number(4) == 2, 1 - F.col("toxic")).otherwise(
        F.col("toxic")
    )
    large_sample_dir = sample_dir.replace("sf0.01", "sf0.1")
    read_table(spark, large_sample_dir, "labels").withColumn(
        "toxic", flipped_label
    ).write.parquet(str(tmp_path / "labels.parquet"))
    (tmp_path / "documents.parquet").symlink_to(f"{large_sample_dir}/documents.parquet")
    results = collect_by_key(
        queries.toxicity_scores(spark, str(tmp_path)),
        "doc_id",
        "held_out",
        "score",
        "predicted",
    )
    assert all(
        row[0] == (zlib.crc32(str(doc_id).encode()) % 4 == 2)
        for doc_id, row in results.items()
    )
    labels = read_parquet_rows(large_sample_dir, "labels", "doc_id", "toxic")
    y_true, y_score, y_pred = np.array(
        [(toxic, *results[i][1:]) for i, toxic in labels if results[i][0]]
    ).T
    assert pairwise_auc(y_true, y_score) > 0.95
    assert y_pred[y_true == 1].mean() > 0.9 and y_pred[y_true == 0].mean() < 0.02

"""Test distributed language model probabilities against textbook reference implementations."""

import math
import zlib
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from holdfast.llm import queries
from holdfast.llm.ppm import ContextTrie, train_ppm
from holdfast.llm.token_models import score_documents
from holdfast.llm.unigrams import train_unigrams
from holdfast.sources.literal import literal_frame
from tests.comparison import collect_by_key, collect_rows
from tests.llm.corpus import (
    make_corpus_df,
    make_edge_case_rows,
    generate_text,
    read_parquet_rows,
    with_conflicting_columns,
)


def count_ngrams(text, order):
    padded = b"\xff" * order + text + b"\xff"
    return Counter(
        (padded[i - order : i], padded[i]) for i in range(order, len(padded))
    )


def reference_ppm(train_texts, order):
    trie = defaultdict(Counter)
    for (context, symbol), count in sum(
        (count_ngrams(text, order) for text in train_texts), Counter()
    ).items():
        for start in range(order + 1):
            trie[context[start:]][symbol] += count

    def probability(context, symbol):
        prob, excluded = 1.0, set()
        for start in range(order + 1):
            counts = {
                sym: count
                for sym, count in trie[context[start:]].items()
                if sym not in excluded
            }
            if counts:
                prob *= counts.get(symbol, len(counts)) / (
                    sum(counts.values()) + len(counts)
                )
                if symbol in counts:
                    return prob
                excluded |= counts.keys()
        return prob / (256 - len(excluded))

    return lambda text: sum(
        count * math.log10(probability(*ngram))
        for ngram, count in count_ngrams(text, order).items()
    )


def reference_unigrams(train_texts):
    counts = Counter(
        word for text in train_texts for word in [*text.lower().split(), None]
    )
    total = counts.total() + 0.1 * (len(counts) + 1)

    def score(text):
        freqs = [counts[word] for word in [*text.lower().split(), None]]
        return (
            len(freqs),
            sum(map(bool, freqs)),
            sum(math.log10((count + 0.1) / total) for count in freqs),
        )

    return score


@pytest.mark.parametrize(("order", "broadcast_tokens"), [(4, 100_000), (6, 20), (0, 0)])
def test_edge_case_scores_match_reference_for_any_broadcast_limit(
    spark, order, broadcast_tokens
):
    train_rows = [
        *make_edge_case_rows()[:9],
        (50, generate_text(300, 7)),
        (50, generate_text(300, 7)),
    ]
    rows = make_edge_case_rows()
    train_df = with_conflicting_columns(make_corpus_df(spark, train_rows))
    models = {"ppm": train_ppm(train_df, order), "words": train_unigrams(train_df)}
    scored_df = score_documents(
        with_conflicting_columns(make_corpus_df(spark, rows)), models, broadcast_tokens
    )
    train_texts = [(text or "").encode() for _, text in train_rows]
    score_ppm = reference_ppm(train_texts, order)
    score_unigrams = reference_unigrams(train_texts)
    expected = [
        (
            doc_id,
            score_ppm((text or "").encode()),
            *score_unigrams((text or "").encode()),
        )
        for doc_id, text in rows
    ]
    actual = collect_rows(scored_df, "doc_id", "ppm.log10_prob", "words.*")
    actual, expected = (
        sorted((-1 if i is None else i, *rest) for i, *rest in scores)
        for scores in (actual, expected)
    )
    assert actual == [pytest.approx(row, rel=1e-9) for row in expected]


def test_probabilities_sum_to_one_for_each_context(spark, nothing_is_small):
    model = train_ppm(
        make_corpus_df(spark, [(1, "abracadabra"), (2, "cadet")]), order=2
    )
    contexts = [b"ab", b"ad", b"za", b"zz", b"\xff\xff"]
    tokens = [
        (int.from_bytes([1, *context, symbol], "big"),)
        for context in contexts
        for symbol in range(256)
    ]
    scored_df = model.price_unknown(literal_frame(spark, tokens, "token bigint"))
    totals_df = scored_df.groupBy(F.shiftright("token", 8)).agg(
        F.sum(F.pow(10, "log10_prob")).alias("total")
    )
    assert [total for (total,) in collect_rows(totals_df, "total")] == pytest.approx(
        [1] * len(contexts)
    )


def test_trie_root_lookups_do_not_cause_partition_skew(
    spark, nothing_is_small, setting
):
    trie = ContextTrie.of(
        train_ppm(make_corpus_df(spark, [(1, "abracadabra")]), order=2).table, 2
    )
    edges_df = (
        spark.range(256, 512, numPartitions=4)
        .toDF("edge")
        .withColumn("node", F.shiftright("edge", 8))
    )
    with setting("spark.sql.adaptive.enabled", "false"):
        actual = collect_rows(
            trie._with_counts(edges_df).withColumn("task", F.spark_partition_id()),
            "task",
            "total",
        )
    assert sorted(Counter(actual).values()) == [64] * 4 and {
        total for _, total in actual
    } == {12}


def test_empty_tables(spark):
    empty_df = make_corpus_df(spark, [])
    models = {"ppm": train_ppm(empty_df), "words": train_unigrams(empty_df)}
    assert score_documents(empty_df, models).collect() == []
    ((ppm_score, unigram_score),) = collect_rows(
        score_documents(make_corpus_df(spark, [(1, "ab")]), models), "ppm", "words"
    )
    assert tuple(ppm_score) == pytest.approx((3, 0, -3 * math.log10(256))) and tuple(
        unigram_score
    ) == (2, 0, 0)


def test_scores_match_reference_on_sample_data(spark, sample_dir):
    data_dir = sample_dir.replace("sf0.01", "sf0.001")
    texts = {
        doc_id: text.encode().lower()
        for doc_id, text in read_parquet_rows(data_dir, "documents", "doc_id", "text")
    }
    train_texts = {
        doc_id: text
        for doc_id, text in texts.items()
        if zlib.crc32(str(doc_id).encode()) % 10
    }
    score_ppm = reference_ppm(train_texts.values(), 4)
    score_unigrams = reference_unigrams(train_texts.values())
    train_tokens = sum(len(text.split()) + 1 for text in train_texts.values())
    columns = "held_out", "train_tokens", "n_tokens", "n_known", "base_score", "score"
    expected = {
        i: pytest.approx(
            (
                i not in train_texts,
                train_tokens,
                *score_unigrams(texts[i]),
                score_ppm(texts[i]),
            )
        )
        for i in texts
    }
    assert (
        collect_by_key(
            queries.language_model_scores(spark, data_dir), "doc_id", *columns
        )
        == expected
    )

"""Detection and redaction of personal data (PII). No Python runs on executors.

Strict rules detect e-mail addresses, IP addresses, card numbers and international phone numbers. ``bootstrap`` uses
these matches as seeds to learn context patterns, which then detect identifiers that the rules miss, such as a local
phone number after "call me at" or a card number with a typo.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from holdfast.llm.bootstrap import BootstrapSettings
from holdfast.llm.columns import unique_column_name, columns_except, text_or_empty
from holdfast.llm.spans import (
    Detector,
    code_points,
    find_all,
    let,
    make_struct,
    replace_spans,
    text_between,
)
from holdfast.operators.joins import join_dimension
from holdfast.sources.scratch import materialize

_OCTET = "0*(?:25[0-5]|2[0-4][0-9]|1?[0-9]?[0-9])"
_CONTEXT_CODE_POINTS = 80
_FILTER_SLOTS = 1 << 21


def _digits(match: Column) -> Column:
    return F.regexp_replace(match, "[^0-9]+", "")


def _is_card_number(match: Column) -> Column:
    def luhn_value(digit: Column, position: Column) -> Column:
        value = digit.cast("int") * (1 + position % 2)
        return F.when(value > 9, value - 9).otherwise(value)

    checksum = F.aggregate(
        F.transform(F.split(F.reverse(_digits(match)), ""), luhn_value),
        F.lit(0),
        lambda acc, x: acc + x,
    )
    return F.when(
        F.length(_digits(match)).between(13, 19), checksum % 10 == 0
    ).otherwise(False)


# The lookbehinds and possessive quantifiers do not change what matches. They prevent quadratic backtracking and
# stack overflows on long runs of letters or digits.
RULES = (
    Detector(
        "email",
        r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
        "@",
    ),
    Detector(
        "ip",
        r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}",
        None,
        lambda ip: ip.rlike(rf"^{_OCTET}(?:\.{_OCTET}){{3}}$"),
    ),
    Detector("card", r"[0-9](?:[\x20-]?[0-9])++", None, _is_card_number),
    Detector(
        "phone",
        r"\+[0-9][\x20().0-9-]+[0-9]",
        None,
        lambda phone: F.length(_digits(phone)).between(9, 15),
    ),
)
# Matches anything that looks like an identifier: alphanumeric groups containing at least six digits in total.
CANDIDATE = Detector(
    "candidate",
    r"(?<![A-Za-z0-9])(?:[A-Z]{1,8}+-?|\((?=[0-9]++\) ?[0-9]))?"
    r"[0-9][A-Za-z0-9]*+(?:(?:[-./_ ]|\) ?)[0-9][A-Za-z0-9]*+)*+",
    accepts=lambda match: F.length(_digits(match)).between(6, 32),
)


def discover_identifiers(
    docs: DataFrame,
    seeds: DataFrame | None = None,
    settings: BootstrapSettings = BootstrapSettings(),
) -> DataFrame:
    """Use context patterns to find spans that the rules miss.

    Returns the ``digest`` and ``found`` spans of each text that has any. ``seeds`` optionally supplies the ``kind``
    and ``value`` of additional known identifiers, such as a few employee ids. Once a value is accepted, it is
    reported throughout the corpus. Its kind is that of its seeds, prefixed with ``likely_``.
    """
    raw_mentions = docs.select(F.inline(_extract_mentions(text_or_empty())))
    mentions = materialize(
        raw_mentions.groupBy(*raw_mentions.columns).agg(F.count("*").alias("copies"))
    )
    all_seeds = mentions.filter(F.col("kind") != CANDIDATE.kind).select("kind", "value")
    if seeds is not None:
        all_seeds = all_seeds.unionByName(seeds.select("kind", "value").dropna())
    instances = settings.grow(
        _build_informative_edges(docs, mentions, settings), all_seeds
    )

    candidates = mentions.filter(F.col("kind") == CANDIDATE.kind).select(
        "digest", "start", "end", "value"
    )
    span = F.struct(F.concat(F.lit("likely_"), "kind").alias("kind"), "start", "end")
    return materialize(
        candidates.join(instances, "value")
        .groupBy("digest")
        .agg(F.collect_list(span).alias("found"))
    )


def find_personal_data(
    docs: DataFrame,
    seeds: DataFrame | None = None,
    settings: BootstrapSettings = BootstrapSettings(),
) -> DataFrame:
    """Add a ``spans`` column with the ``kind``, ``start`` and ``end`` of each personal data match.

    Rule matches come first, in rule order, followed by discovered spans. Spans from different rules may overlap.
    Null or empty text has no spans.
    """
    digest_col, found_col, rule_spans_col = (
        unique_column_name(docs, name) for name in ("digest", "found", "ruled")
    )
    discovered = discover_identifiers(docs, seeds, settings).toDF(digest_col, found_col)
    rule_spans = F.transform(
        _rule_spans(text_or_empty()), lambda span: span.dropFields("value")
    )
    joined = join_dimension(
        docs.withColumns(
            {digest_col: _digest(text_or_empty()), rule_spans_col: rule_spans}
        ),
        discovered,
        digest_col,
        "left",
    )
    spans = F.concat(rule_spans_col, F.coalesce(F.sort_array(found_col), F.array()))
    return joined.select(*columns_except(docs, "spans"), spans.alias("spans"))


def redact_personal_data(
    docs: DataFrame,
    seeds: DataFrame | None = None,
    settings: BootstrapSettings = BootstrapSettings(),
) -> DataFrame:
    """Replace each personal data span with a placeholder for its kind, such as ``[EMAIL]``.

    Nulls and texts without spans are unchanged. Overlapping spans merge into one placeholder, named after the
    earliest span. The rules run a second time on redacted text, because a card number that runs into an adjacent
    span can only be detected once that span is replaced.
    """

    def format_placeholder(span: Column, prev_end: Column) -> Column:
        return F.when(
            span["start"] >= prev_end, F.format_string("[%s]", F.upper(span["kind"]))
        ).otherwise("")

    def reapply_rules(text: Column) -> Column:
        return F.when(
            F.size("spans") > 0,
            replace_spans(text, _rule_spans(text), format_placeholder),
        ).otherwise(text)

    annotated = find_personal_data(
        docs.select("text", F.struct(*columns_except(docs)).alias("row")),
        seeds,
        settings,
    )
    redacted = let(
        replace_spans(F.col("text"), F.col("spans"), format_placeholder), reapply_rules
    )
    return annotated.select(
        *(
            (redacted if name == "text" else F.col("row")[name]).alias(name)
            for name in docs.columns
        )
    )


def _digest(text: Column) -> Column:
    return F.unhex(F.sha2(text, 256))


def _rule_spans(text: Column) -> Column:
    return F.when(text.rlike("[0-9@]"), find_all(text, RULES)).otherwise(F.array())


def _words(text: Column) -> Column:
    return F.regexp_extract_all(F.lower(text), F.lit(r"\p{L}++"), 0)


def _extract_mentions(text: Column) -> Column:
    """Extract rule matches and the candidate spans between them, with up to two context words on each side."""

    def mask_span(span: Column, prev_end: Column) -> Column:
        return F.repeat(F.lit("|"), span["end"] - F.greatest(span["start"], prev_end))

    def append_candidates(rule_spans: Column) -> Column:
        return F.concat(
            rule_spans, let(replace_spans(text, rule_spans, mask_span), CANDIDATE.find)
        )

    def add_context(spans: Column, doc: Column) -> Column:
        def to_mention(span: Column) -> Column:
            before = _words(
                text_between(
                    doc["points"], span["start"] - _CONTEXT_CODE_POINTS, span["start"]
                )
            )
            after = _words(
                text_between(
                    doc["points"], span["end"], span["end"] + _CONTEXT_CODE_POINTS
                )
            )
            context = {
                "before": F.reverse(F.slice(F.reverse(before), 1, 2)),
                "after": F.slice(after, 1, 2),
            }
            span_fields = {
                name: span[name] for name in ("kind", "start", "end", "value")
            }
            return make_struct(digest=doc["digest"], **span_fields, **context)

        return F.transform(spans, to_mention)

    def build_mentions(spans: Column) -> Column:
        doc = make_struct(points=code_points(text), digest=_digest(text))
        return F.when(
            F.size(spans) > 0, let(doc, lambda bound_doc: add_context(spans, bound_doc))
        )

    return F.when(
        text.rlike("[0-9@]"),
        let(let(find_all(text, RULES), append_candidates), build_mentions),
    )


def _build_informative_edges(
    docs: DataFrame, mentions: DataFrame, settings: BootstrapSettings
) -> DataFrame:
    """Return distinct ``(pattern, value)`` pairs. A pattern is the unigram or bigram before or after a mention.

    Low-specificity phrases such as "the" mostly occur away from mentions, so they are dropped as uninformative.
    """
    before, after = F.col("before"), F.col("after")
    phrases = [
        ("before", F.size(before) > 0, F.xxhash64(F.get(before, F.size(before) - 1))),
        ("before", F.size(before) > 1, F.xxhash64(F.get(before, 0), F.get(before, 1))),
        ("after", F.size(after) > 0, F.xxhash64(F.get(after, 0))),
        ("after", F.size(after) > 1, F.xxhash64(F.get(after, 0), F.get(after, 1))),
    ]
    patterns = F.array(
        *(
            make_struct(side=F.lit(side), phrase=F.when(exists, key))
            for side, exists, key in phrases
        )
    )
    occurrences = mentions.select("value", "copies", F.inline(patterns)).dropna()
    edges = materialize(
        occurrences.groupBy("side", "phrase", "value").agg(
            F.sum("copies").alias("copies")
        )
    )
    pattern_stats = edges.groupBy("side", "phrase").agg(
        F.count("*").alias("values"), F.sum("copies").alias("beside_mention")
    )
    frequent = materialize(
        pattern_stats.filter(F.col("values") >= settings.min_support)
    )
    with_counts = frequent.join(_count_phrases(docs, frequent), "phrase")
    informative = materialize(
        with_counts.filter(
            F.col("beside_mention") >= settings.min_specificity * F.col("anywhere")
        )
    )
    return edges.join(informative, ["side", "phrase"]).select(
        F.xxhash64("side", "phrase").alias("pattern"), "value"
    )


def _count_phrases(docs: DataFrame, target_phrases: DataFrame) -> DataFrame:
    """Count occurrences of ``target_phrases`` across the corpus. Hash collisions may include a few other phrases.

    The target hashes modulo ``_FILTER_SLOTS`` are broadcast as a prefilter. This bounds the broadcast size and drops
    most words before the shuffle.
    """
    bigrams = let(
        _words(text_or_empty()),
        lambda words: F.arrays_zip(words, F.slice(words, 2, F.size(words))),
    )
    words = docs.select(F.inline(bigrams).alias("word", "next"))
    phrase_hashes = F.array(
        F.xxhash64("word"),
        F.when(F.col("next").isNotNull(), F.xxhash64("word", "next")),
    )
    slot = F.pmod("phrase", F.lit(_FILTER_SLOTS)).alias("slot")
    phrases = words.select(F.explode(phrase_hashes).alias("phrase")).select(
        "phrase", slot
    )
    prefiltered = phrases.join(
        F.broadcast(target_phrases.select(slot).distinct()), "slot", "left_semi"
    )
    return prefiltered.groupBy("phrase").agg(F.count("*").alias("anywhere"))

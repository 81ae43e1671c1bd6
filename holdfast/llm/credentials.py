"""Detection of leaked credentials: identifiers, secrets and endpoints. No Python runs on executors.

Strong matches are always reported. Weak matches, such as a username, a host or a random-looking string, are common
in benign text, so they are reported only if the same scope contains a complementary match: an identifier or
endpoint for a secret, and vice versa. A scope ends at a blank line, a ``[section]`` header or a ``---`` separator.
Texts are read once, and only span positions are shuffled.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from holdfast.llm.columns import text_or_empty
from holdfast.llm.spans import (
    Detector,
    find_all,
    let,
    make_struct,
    prefix_scan,
    sort_spans,
)
from holdfast.sources.scratch import materialize

_BIN_WIDTH = 200

_ASSIGNMENT = r"""["']?\x20*+[:=]\x20*+["']?"""
_SECRET_NAME = rf"(?i)(?:password|passwd|secret|token|api_?key){_ASSIGNMENT}"
_LOGIN = r"[^\s/@]{1,200}@"

STRONG_DETECTORS = (
    Detector(
        "assign",
        rf"{_SECRET_NAME}[A-Za-z0-9+/_.=-]++",
        needs="[:=]",
        accepts=lambda match: match.rlike(rf"^{_SECRET_NAME}[A-Za-z0-9+/_.=-]{{6}}"),
    ),
    Detector("access", "AKIA[A-Z0-9]{16,}+"),
    Detector("hex", "[0-9a-f]{24,}+"),
)
WEAK_DETECTORS = (
    Detector(
        "identifier",
        rf"(?i)(?<![a-z])(?:user(?:_?name|_?id)?|login|uid|(?:account|app|client|key)_?s?id){_ASSIGNMENT}[\w.@-]{{3,}}+",
        needs="[:=]",
    ),
    Detector(
        "weak_secret",
        rf"""(?i)(?<![a-z])(?:pass(?:word|wd|phrase)?|pwd?|pin|secret|token|auth|key){_ASSIGNMENT}[^\s"',;]{{4,}}+""",
        needs="[:=]",
    ),
    Detector("url_login", r"(?<=://)[^\s/:@]{1,99}+:[^\s/@]{1,100}+(?=@)", needs="://"),
    Detector(
        "random",
        "(?<![A-Za-z0-9+/])[A-Za-z0-9+/]{32,}+={0,2}",
        needs="[0-9]",
        accepts=lambda match: match.rlike("[0-9]")
        & match.rlike("[a-z][A-Z]")
        & match.rlike("[A-Z]{2}"),
    ),
    Detector(
        "endpoint",
        rf"(?i)(?:(?<=://)(?!{_LOGIN})|(?<=@)(?<=://{_LOGIN})|(?<![a-z])(?:host(?:name)?|server|endpoint){_ASSIGNMENT})"
        r"[a-z0-9][a-z0-9.-]++(?!://)(?::[0-9]++)?",
        needs="[:=]",
    ),
)
KINDS = tuple(detector.kind for detector in (*STRONG_DETECTORS, *WEAK_DETECTORS))
SECRET_KINDS = ("assign", "hex", "weak_secret", "url_login", "random")

_SCOPE_END = Detector(
    "scope_end", r"\n[ \t\r]*+(?=\n|\[[^\]\n]{1,100}+\][ \t\r]*+\n|---)"
)


def find_secrets(docs: DataFrame) -> DataFrame:
    """Return the ``doc_id`` and credential ``spans`` for each row, dropping all other columns.

    Each span has a ``kind``, ``start``, ``end`` and ``linked_to``. Spans are sorted by start, then in ``KINDS``
    order. For a weak span, ``linked_to`` is the start of the nearest complementary span in its scope, at any
    distance, with ties going to the earlier one. For a strong span it is null. Null or empty text has no spans.
    """
    scanned = docs.select("doc_id", _find_scoped_spans(text_or_empty()).alias("parts"))
    doc_spans = materialize(scanned.withColumn("row", F.monotonically_increasing_id()))
    links = _link_weak_spans(doc_spans.select("row", F.inline("parts")))
    doc_links = links.groupBy("row").agg(
        F.collect_list(F.struct("kind", "start", "end", "linked_to")).alias("linked")
    )

    def to_unlinked_span(span: Column) -> Column:
        return make_struct(
            kind=span.kind,
            start=span.start,
            end=span.end,
            linked_to=F.lit(None).cast("int"),
        )

    strong_spans = F.transform(
        F.filter("parts", lambda span: is_strong(span["kind"])), to_unlinked_span
    )
    spans = F.concat(strong_spans, F.coalesce("linked", F.array()))
    sorted_spans = sort_spans(
        spans,
        lambda span: [
            span["start"],
            F.array_position(F.lit(list(KINDS)), span["kind"]),
        ],
    )
    return doc_spans.join(doc_links, "row", "left").select(
        "doc_id", sorted_spans.alias("spans")
    )


def is_strong(kind: Column) -> Column:
    return kind.isin([detector.kind for detector in STRONG_DETECTORS])


def _find_scoped_spans(text: Column) -> Column:
    """Find the strong and weak spans in ``text`` and tag each with its scope id."""

    def with_scope(span: Column, scope: Column) -> Column:
        return make_struct(kind=span.kind, start=span.start, end=span.end, scope=scope)

    def assign_scope_ids(sorted_spans: Column) -> Column:
        scopes = prefix_scan(
            F.transform(
                sorted_spans, lambda span: (span["kind"] == _SCOPE_END.kind).cast("int")
            )
        )
        return F.filter(
            F.zip_with(sorted_spans, scopes, with_scope),
            lambda span: span["kind"] != _SCOPE_END.kind,
        )

    def resolve_scopes(spans: Column) -> Column:
        with_delimiters = F.when(
            F.size(spans) > 1, F.concat(spans, _SCOPE_END.find(text))
        ).otherwise(spans)
        return let(sort_spans(with_delimiters), assign_scope_ids)

    return let(find_all(text, (*STRONG_DETECTORS, *WEAK_DETECTORS)), resolve_scopes)


def _link_weak_spans(spans: DataFrame) -> DataFrame:
    """Return the weak spans that have a complementary span and do not overlap a strong span.

    The range join is implemented as an equi-join on bins; bin width does not affect the result. A span is compared
    only with spans in its own bins and the few propagated to them, so work per span is constant for any scope length.
    """
    binned = spans.withColumn(
        "bin", F.explode(F.sequence(_bin_index("start"), _bin_index("end")))
    )
    weak_spans = binned.filter(~is_strong(F.col("kind")))
    candidates = binned.select(
        "row", "scope", "bin", F.struct("kind", "start", "end").alias("other")
    )
    gap = F.greatest(
        F.col("other.start") - F.col("end"), F.col("start") - F.col("other.end")
    )
    pairs = weak_spans.join(
        candidates.unionByName(_nearest_spans_per_bin(candidates)),
        ["row", "scope", "bin"],
    )
    is_complement = (
        F.col("kind").isin(*SECRET_KINDS) != F.col("other.kind").isin(*SECRET_KINDS)
    ) & (gap >= 0)
    links = pairs.groupBy("row", "kind", "start", "end").agg(
        F.min(F.when(is_complement, make_struct(gap=gap, start=F.col("other.start"))))[
            "start"
        ].alias("linked_to"),
        F.bool_or(is_strong(F.col("other.kind")) & (gap < 0)).alias("known"),
    )
    return links.filter(F.col("linked_to").isNotNull() & ~F.col("known"))


def _nearest_spans_per_bin(candidates: DataFrame) -> DataFrame:
    """For each non-empty bin, find the nearest in-scope secret and non-secret spans strictly before and after it."""
    is_secret = F.col("other.kind").isin(*SECRET_KINDS)
    start = F.col("other.start")
    bin_aggs, nearest_cols = [], {}
    for boundary, direction in (("end", 1), ("start", -1)):
        window = Window.partitionBy("row", "scope").orderBy(F.col("bin") * direction)
        ranked = make_struct(
            rank=F.col(f"other.{boundary}") * -direction,
            start=start,
            other=F.col("other"),
        )
        for name, condition in (
            (f"secret_by_{boundary}", is_secret),
            (f"rest_by_{boundary}", ~is_secret),
        ):
            bin_aggs.append(
                F.min(
                    F.when(
                        condition & (_bin_index(f"other.{boundary}") == F.col("bin")),
                        ranked,
                    )
                ).alias(name)
            )
            nearest_cols[name] = F.min(name).over(
                window.rowsBetween(Window.unboundedPreceding, -1)
            )["other"]
    propagated = (
        candidates.groupBy("row", "scope", "bin")
        .agg(*bin_aggs)
        .withColumns(nearest_cols)
    )
    return propagated.select(
        "row",
        "scope",
        "bin",
        F.explode(F.array_compact(F.array(*nearest_cols))).alias("other"),
    )


def _bin_index(position_col: str) -> Column:
    return F.floor(F.col(position_col) / _BIN_WIDTH)

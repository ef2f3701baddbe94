"""Detect and redact personal data (PII) with weak supervision. All text processing runs in the JVM.

Regex patterns generate candidates. Email addresses, IPv4 addresses, card numbers and international phone numbers
that pass their base rules are always reported. Pattern, dictionary and context labeling functions vote on every
candidate, and their accuracies are estimated from their agreement. A classifier trained on the resulting labels
decides which of the remaining candidates are also reported.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    array_compact,
    array_join,
    array_position,
    array_prepend,
    array_size,
    coalesce,
    col,
    collect_list,
    concat,
    expr,
    flatten,
    inline,
    left,
    length,
    lit,
    regexp_extract_all,
    regexp_replace,
    right,
    sort_array,
    split,
    struct,
    substring,
    transform,
    try_element_at,
    when,
    xxhash64,
    zip_with,
)

from tillwise.functions.literals import typed_literal
from tillwise.llm.frames import let, merge_spans, row_key, prefix_sums, join_findings
from tillwise.llm.labelers import (
    BASE_PATTERNS,
    CANDIDATE_PATTERNS,
    CandidatePattern,
    build_labelers,
    passes_base_rule,
    extract_words,
)
from tillwise.llm.weak_supervision import WeakClassifier, hashed_features
from tillwise.operators.stored import tidy, written

BASE_KINDS = [pattern.kind for pattern in BASE_PATTERNS]
CONTEXT_CHARS = 40


@tidy
def find_personal_data(
    docs: DataFrame, min_probability: float = 0.65, sample_rows: int = 20_000
) -> DataFrame:
    """Add ``pii_spans``, an array of ``(kind, start, end, probability)`` sorted by start, then by pattern order.

    Offsets are in code points. Base spans of different kinds may overlap; any other span is dropped if an earlier
    span contains it. Labeler accuracies are estimated from all candidates, and the classifier is fitted on at most
    ``sample_rows`` of them.

    Null or empty texts have no spans, and long texts are not truncated. Duplicate rows get the same spans and are
    counted once in training. Empty input returns no rows.
    """
    labelers = build_labelers()
    votes_df = _extract_candidates(docs).withColumn("votes", array(*labelers.values()))
    model_cols = {
        "features": _build_features(len(labelers)),
        "identity": xxhash64("key", "kind", "start"),
    }
    candidates = written(
        votes_df.withColumns(model_cols).select(
            "key", "kind", "start", "end", "votes", *model_cols
        )
    )
    classifier = WeakClassifier.fit(candidates, len(labelers), sample_rows)

    is_base = col("kind").isin(BASE_KINDS)
    order = array_position(
        typed_literal(
            [pattern.kind for pattern in CANDIDATE_PATTERNS], "array<string>"
        ),
        col("kind"),
    )
    preceding_rows = (
        Window.partitionBy("key")
        .orderBy("start", "order")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    accepted_df = (
        candidates.withColumns(
            {"probability": classifier.probability("features"), "order": order}
        )
        .where(is_base | (col("probability") >= min_probability))
        .withColumn(
            "covered_until", coalesce(F.max("end").over(preceding_rows), lit(0))
        )
        .where(is_base | (col("end") > col("covered_until")))
    )
    span = struct(
        "start", "order", struct("kind", "start", "end", "probability").alias("span")
    )
    spans_df = accepted_df.groupBy("key").agg(sort_array(collect_list(span))["span"])
    return join_findings(docs, spans_df, lambda spans: struct(spans.alias("pii_spans")))


def redact_spans(text: Column, spans: Column, mask: str = "[redacted]") -> Column:
    """Merge overlapping spans and replace each merged span with ``mask``. Null text stays null."""

    def extract_unmasked_segments(merged: Column) -> Column:
        starts = array_prepend(merged["end"].cast("array<int>"), 0)
        ends = array_append(merged["start"].cast("array<int>"), length(text))
        return zip_with(
            starts, ends, lambda start, end: substring(text, start + 1, end - start)
        )

    return when(
        text.isNotNull(),
        array_join(let(merge_spans(spans), extract_unmasked_segments), mask),
    )


def _extract_candidates(docs: DataFrame) -> DataFrame:
    """Return leftmost matches as ``(key, kind, start, end, value, before, after)``, dropping base rule failures.

    Offsets are computed and rules applied before the shuffle, so rejected matches are never shuffled.
    """
    hints = list(dict.fromkeys(pattern.hint for pattern in CANDIDATE_PATTERNS))

    def find_all_matches(has_hint: Column) -> Column:
        per_pattern = (
            when(has_hint[hints.index(pattern.hint)], _find_matches(pattern))
            for pattern in CANDIDATE_PATTERNS
        )
        return flatten(array_compact(array(*per_pattern)))

    matches = let(array(*(col("text").rlike(hint) for hint in hints)), find_all_matches)
    matches_df = docs.select(row_key().alias("key"), "text").select(
        "key", inline(matches)
    )
    return matches_df.where(coalesce(passes_base_rule(), lit(True))).distinct()


def _build_features(labeler_count: int) -> Column:
    """Build hashed features from a candidate's kind, votes, shape, length, prefix, suffix and context words."""
    shape = col("value")
    for pattern, replacement in ((r"\p{Lu}+", "A"), (r"\p{Ll}+", "a"), ("[0-9]+", "9")):
        shape = regexp_replace(shape, pattern, replacement)
    value_features = (
        left(shape, lit(12)),
        length("value"),
        expr("left(value, 2)"),
        expr("right(value, 3)"),
    )
    return hashed_features(
        col("kind"),
        *(col("votes")[i] for i in range(labeler_count)),
        *(concat("kind", feature) for feature in value_features),
        try_element_at(extract_words("before"), lit(-1)),
        try_element_at(extract_words("before"), lit(-2)),
        try_element_at(extract_words("after"), lit(1)),
    )


def _find_matches(candidate_pattern: CandidatePattern) -> Column:
    """Return a pattern's matches, or null if none. Offsets are prefix sums of the gap and match lengths."""

    def build_match_structs(values: Column, gaps: Column, ends: Column) -> Column:
        return transform(
            values,
            lambda value, i: struct(
                lit(candidate_pattern.kind).alias("kind"),
                (ends[i] - length(value)).alias("start"),
                ends[i].alias("end"),
                value.alias("value"),
                right(gaps[i], lit(CONTEXT_CHARS)).alias("before"),
                left(gaps[i + 1], lit(CONTEXT_CHARS)).alias("after"),
            ),
        )

    def add_offsets(values: Column, gaps: Column) -> Column:
        deltas = transform(
            values, lambda value, i: (length(gaps[i]) + length(value)).cast("long")
        )
        return let(
            prefix_sums(deltas), lambda ends: build_match_structs(values, gaps, ends)
        )

    def locate_matches(values: Column) -> Column:
        all_gaps = split("text", candidate_pattern.pattern)
        return when(
            array_size(values) > 0,
            let(all_gaps, lambda gaps: add_offsets(values, gaps)),
        )

    return let(
        regexp_extract_all("text", lit(candidate_pattern.pattern), 0), locate_matches
    )

"""Detect and redact personal data (PII) with weak supervision, using built-in Spark functions.

1. Patterns extract candidate spans, and regex, checksum, gazetteer and context labelers vote on each.
2. Candidates are counted by kind and vote pattern across the corpus. From those few hundred counts,
   expectation-maximisation estimates each labeler's accuracy per kind, without hand-labelled data.
3. The accuracies give every candidate a soft label, on which one more aggregation trains a naive Bayes span
   classifier. Its features are the span's shape, its first word and the surrounding words.
4. The final score is the sum of the classifier and vote log-odds. The classifier therefore resolves conflicting votes,
   and detects spans on which all labelers abstain if their context resembles that of labelled spans.

Base spans (emails, plus IP addresses, cards and international phone numbers that pass validation) are always reported.
Offsets are zero-based code points with exclusive ends. Spans may overlap. Each row is scored on its text alone, so
null ids and duplicate rows get no special treatment, and a null text has no spans.
"""

import json
from collections import defaultdict
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_join,
    coalesce,
    col,
    concat,
    decode,
    element_at,
    encode,
    exists,
    exp,
    explode,
    floor,
    from_json,
    get,
    greatest,
    inline,
    least,
    left,
    length,
    lit,
    log2,
    lower,
    pmod,
    regexp_extract,
    regexp_extract_all,
    regexp_replace,
    right,
    sequence,
    size,
    sort_array,
    split,
    struct,
    substr,
    substring,
    transform,
    upper,
    when,
    zip_with,
)

from riskloom.llm.columns import evaluate_once, text_or_empty
from riskloom.llm.label_model import estimate_accuracies, log_odds
from riskloom.llm.pii_labelers import (
    PREFILTERS,
    PATTERN_MATCHERS,
    KINDS,
    LABELERS,
    PatternMatcher,
    passes_checksum,
    votes,
)
from riskloom.sources.scratch import Workspace, store

CONTEXT_CHARS = 40
FEATURES_PER_KIND = 1024
# Soft label for candidates on which all labelers abstain.
ALL_ABSTAIN_LABEL = 0.1
# Pseudo-count that smooths each feature's positive rate towards the average for its kind.
FEATURE_SMOOTHING = 4
# Naive Bayes is overconfident. The cap stops it from overriding a single unopposed labeler of typical accuracy.
MAX_CLASSIFIER_ODDS = 2.0


@dataclass(frozen=True)
class SpanModel:
    """PII span model: labeler ``accuracies`` and classifier ``biases`` per kind, and ``weights`` per feature."""

    accuracies: list[list[float]]
    biases: list[float]
    weights: list[float]

    def spans(self, text: Column) -> Column:
        """Return the PII spans in a text as an array of (kind, start, end, base), sorted by start, then kind."""
        return self.choose(_extract_candidates(text))

    def choose(self, candidates: Column) -> Column:
        def is_pii(candidate: Column) -> Column:
            weights = _typed_literal(self.weights)
            bias = _typed_literal(self.biases)[candidate.kind]
            logit = aggregate(
                candidate.features, bias, lambda acc, feature: acc + weights[feature]
            )
            clipped = greatest(
                least(logit, lit(MAX_CLASSIFIER_ODDS)), lit(-MAX_CLASSIFIER_ODDS)
            )
            return candidate.base | (
                _vote_log_odds(self.accuracies, candidate.kind, candidate.votes)
                + clipped
                > 0
            )

        def to_span(candidate: Column) -> Column:
            fields = (candidate[name].alias(name) for name in ("start", "end", "base"))
            return struct(lit(list(KINDS))[candidate.kind].alias("kind"), *fields)

        return transform(sort_array(F.filter(candidates, is_pii)), to_span)


def fit_span_model(docs: DataFrame) -> SpanModel:
    """Fit the labeler accuracies and the classifier on all candidate spans in the documents."""
    with Workspace(docs.sparkSession, "pii-training") as workspace:
        return _fit_from_candidates(
            workspace.store(
                docs.select(
                    _extract_candidates(text_or_empty("text")).alias("candidates")
                )
            )
        )


def find_personal_data(docs: DataFrame) -> DataFrame:
    """Return ``doc_id`` and ``spans`` for each input row, using a model fitted on these documents in the same scan."""
    doc_candidates = store(
        docs.select(
            "doc_id", _extract_candidates(text_or_empty("text")).alias("candidates")
        ),
        "pii-candidates",
    )
    return doc_candidates.select(
        "doc_id",
        _fit_from_candidates(doc_candidates).choose(col("candidates")).alias("spans"),
    )


def redact_personal_data(docs: DataFrame, model: SpanModel) -> DataFrame:
    """Replace each PII span with a tag such as ``<EMAIL>``. Overlapping spans are merged under the first one's tag."""
    text = col("text").cast("string")

    def redact(spans: Column) -> Column:
        # UTF-32 is fixed-width, so slicing does not need to scan from the start of the text.
        inputs = struct(
            encode(text, "UTF-32").alias("wide"), sort_array(spans["end"]).alias("ends")
        )
        return when(size(spans) == 0, text).otherwise(
            evaluate_once(inputs, lambda doc: _redact_spans(spans, doc))
        )

    return docs.withColumn(
        "text", evaluate_once(model.spans(text_or_empty("text")), redact)
    )


def _redact_spans(spans: Column, doc: Column) -> Column:
    """Replace spans with tags. Even with overlaps, no span covers the gap from the n-th sorted end to start n + 1."""

    def slice_text(start: Column, end: Column) -> Column:
        # Prepend a temporary dot so that the decoder cannot mistake the first character for a byte-order mark.
        prefixed = concat(
            lit(".".encode("utf-32-be")),
            substring(doc.wide, 4 * start + 1, 4 * (end - start)),
        )
        return substr(decode(prefixed, "UTF-32"), lit(2))

    def render_gap_and_tag(span: Column, index: Column) -> Column:
        gap_start = coalesce(get(doc.ends, index - 1), lit(0))
        tagged = concat(
            slice_text(gap_start, span.start), lit("<"), upper(span.kind), lit(">")
        )
        return when(gap_start <= span.start, tagged)

    suffix = slice_text(element_at(doc.ends, -1), (length(doc.wide) / 4).cast("int"))
    return concat(array_join(transform(spans, render_gap_and_tag), ""), suffix)


def _fit_from_candidates(doc_candidates: DataFrame) -> SpanModel:
    """Fit a span model. Both collected aggregates are bounded: kinds times vote patterns, and kinds times features."""
    candidates = doc_candidates.select(inline("candidates"))
    pattern_counts = defaultdict(dict)
    for kind, vote_pattern, count in (
        candidates.groupBy("kind", "votes").count().collect()
    ):
        pattern_counts[kind][tuple(vote_pattern)] = count
    accuracies = [
        estimate_accuracies(pattern_counts[kind], len(LABELERS))
        for kind in range(len(KINDS))
    ]

    posterior = 1 / (1 + exp(-_vote_log_odds(accuracies, col("kind"), col("votes"))))
    label = when(exists("votes", lambda vote: vote != 0), posterior).otherwise(
        ALL_ABSTAIN_LABEL
    )
    labelled = candidates.select(
        label.alias("label"), explode("features").alias("feature")
    )
    feature_stats = sorted(
        labelled.groupBy("feature").agg(F.sum("label"), F.count("*")).collect()
    )
    biases = []
    weights = [0.0] * (len(KINDS) * FEATURES_PER_KIND)
    for kind in range(len(KINDS)):
        stats = [
            row for row in feature_stats if row.feature // FEATURES_PER_KIND == kind
        ]
        prior = (sum(label_sum for _, label_sum, _ in stats) + ALL_ABSTAIN_LABEL) / (
            sum(count for *_, count in stats) + 1
        )
        biases.append(log_odds(prior))
        for feature, label_sum, count in stats:
            positive_rate = (label_sum + FEATURE_SMOOTHING * prior) / (
                count + FEATURE_SMOOTHING
            )
            weights[feature] = log_odds(positive_rate) - log_odds(prior)
    return SpanModel(accuracies, biases, weights)


def _typed_literal(values: list, schema: str = "array<double>") -> Column:
    return from_json(lit(json.dumps(values)), schema)


def _vote_log_odds(
    accuracies: list[list[float]], kind: Column, vote_pattern: Column
) -> Column:
    weights = _typed_literal(
        [[log_odds(accuracy) for accuracy in row] for row in accuracies],
        "array<array<double>>",
    )
    weighted_votes = zip_with(
        vote_pattern, weights[kind], lambda vote, weight: vote * weight
    )
    return aggregate(weighted_votes, lit(0.0), lambda acc, x: acc + x)


def _extract_candidates(text: Column) -> Column:
    """Return candidate spans as an array of (start, kind, end, base, votes, features); kind indexes ``KINDS``."""

    def run_matchers(flags: Column) -> Column:
        return concat(
            *(
                when(flags[m.clue], _find_matches(text, m)).otherwise(array())
                for m in PATTERN_MATCHERS
            )
        )

    return evaluate_once(
        struct(
            *(prefilter(text).alias(name) for name, prefilter in PREFILTERS.items())
        ),
        run_matchers,
    )


def _find_matches(text: Column, matcher: PatternMatcher) -> Column:
    """Return a candidate per match. Spark reports no match offsets, so they are summed from match and gap lengths."""

    def build_candidates(matches: Column, gaps: Column) -> Column:
        ends = _prefix_sums(
            transform(matches, lambda value, i: length(gaps[i]) + length(value))
        )
        return transform(
            ends,
            lambda end, i: _build_candidate(
                matcher, end, matches[i], gaps[i], gaps[i + 1]
            ),
        )

    def build_if_matched(matches: Column) -> Column:
        candidates = evaluate_once(
            split(text, matcher.pattern), lambda gaps: build_candidates(matches, gaps)
        )
        return when(size(matches) > 0, candidates).otherwise(array())

    return evaluate_once(
        regexp_extract_all(text, lit(matcher.pattern), 0), build_if_matched
    )


def _build_candidate(
    matcher: PatternMatcher,
    end: Column,
    value: Column,
    gap_before: Column,
    gap_after: Column,
) -> Column:
    kind = KINDS.index(matcher.kind)
    left_context = right(gap_before, lit(CONTEXT_CHARS))
    right_context = left(gap_after, lit(CONTEXT_CHARS))
    raw_features = (
        regexp_replace(regexp_replace(value, r"\p{L}+", "a"), "[0-9]", "0"),
        regexp_extract(lower(value), r"\p{L}+", 0),
        regexp_extract(lower(left_context), r"(\S*+)\s*+\z", 1),
        regexp_extract(lower(right_context), r"\S+", 0),
    )
    features = (
        pmod(F.hash(lit(i), feature), lit(FEATURES_PER_KIND))
        for i, feature in enumerate(raw_features)
    )
    return struct(
        (end - length(value)).alias("start"),
        lit(kind).alias("kind"),
        end.alias("end"),
        (passes_checksum(matcher.kind, value) if matcher.base else lit(False)).alias(
            "base"
        ),
        votes(matcher.kind, value, left_context).alias("votes"),
        array(*(feature + kind * FEATURES_PER_KIND for feature in features)).alias(
            "features"
        ),
    )


def _prefix_sums(numbers: Column) -> Column:
    """Compute inclusive prefix sums of a non-empty array, doubling the stride at each step (Hillis-Steele scan)."""

    def scan_step(sums: Column, step: Column) -> Column:
        stride = F.pow(2, step).cast("int")
        return transform(
            sums, lambda value, i: value + coalesce(get(sums, i - stride), lit(0))
        )

    def scan(terms: Column) -> Column:
        return aggregate(sequence(lit(0), floor(log2(size(terms)))), terms, scan_step)

    return evaluate_once(numbers, scan)

"""Weakly supervised PII detection using only built-in column functions.

Regexes generate candidate spans and labelers vote on them. Corpus-wide vote counts are used to
estimate each labeler's reliability, and the resulting soft labels train a span classifier that also
uses shape and context features. Only the aggregated counts are shuffled and collected. Their size
is bounded because votes and features have low cardinality.
"""

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cashtally.llm.corpus import pick
from cashtally.llm.pii_labelers import CONTEXT_CHARACTERS, PII_KINDS, LABELERS, PiiKind
from cashtally.llm.spans import let, regex_matches
from cashtally.llm.weak_supervision import (
    estimate_reliabilities,
    fit_soft_labels,
    posteriors,
)
from cashtally.session import materialize

MIN_PROBABILITY = 0.65


@dataclass(frozen=True)
class SpanClassifier:
    """Estimated labeler accuracies per PII kind, and logistic regression weights per feature."""

    reliabilities: dict[str, dict[str, float]]
    weights: dict[str, float]

    def probability(self, features: Column) -> Column:
        """Return the probability that a span is PII. Unseen features have zero weight."""
        feature_names = F.lit(list(self.weights)).cast("array<string>")
        weights = F.map_from_arrays(
            feature_names, F.lit(list(self.weights.values())).cast("array<double>")
        )
        logit = F.aggregate(
            features,
            F.lit(0.0),
            lambda acc, name: acc + F.coalesce(weights[name], F.lit(0.0)),
        )
        return 1 / (1 + F.exp(-logit))


def detect_pii(
    docs: DataFrame,
    classifier: SpanClassifier | None = None,
    min_probability: float = MIN_PROBABILITY,
    keep: Sequence[str] = ("doc_id",),
) -> DataFrame:
    """Return each row's `keep` columns and PII `spans`, in `PII_KINDS` order and then by start.

    A span has `kind`, `start` and exclusive `end` in code points, `probability`, and `base`.
    Base spans (well-formed email and IP addresses, card numbers and international phone numbers)
    are always reported; others must reach `min_probability`. If no `classifier` is given, one is
    fitted on `docs`. Null or empty text has no spans, and long text is not truncated. Null ids and
    duplicate rows are preserved, and empty input produces empty output.
    """
    candidates = generate_candidate_spans(
        docs, [name for name in keep if name != "spans"]
    )
    if classifier is None:
        candidates = materialize(candidates)
        classifier = fit_span_classifier(candidates)

    def score_span(span: Column) -> Column:
        probability = classifier.probability(span.features)
        return span.dropFields("votes", "features").withField(
            "probability", probability
        )

    def should_report(span: Column) -> Column:
        return span.base | (span.probability >= min_probability)

    return candidates.withColumn(
        "spans", F.filter(F.transform("spans", score_span), should_report)
    )


def generate_candidate_spans(
    docs: DataFrame, keep: Sequence[str] = ("doc_id",)
) -> DataFrame:
    """Return each row's `keep` columns and all candidate `spans` with `votes` and `features`."""
    spans = F.concat(*(_extract_candidates(F.col("text"), kind) for kind in PII_KINDS))
    return pick(docs, "text", *keep).select(*keep, spans.alias("spans"))


def fit_span_classifier(candidates: DataFrame) -> SpanClassifier:
    """Estimate labeler reliabilities from all candidates and train on the resulting soft labels."""
    counts_df = (
        candidates.select(F.inline("spans"))
        .groupBy("kind", "votes", "features")
        .count()
    )
    count_rows = sorted(counts_df.collect())
    reliabilities, weights = {}, {}
    for kind in sorted({count_row.kind for count_row in count_rows}):
        _, votes, features, counts = zip(
            *(row for row in count_rows if row.kind == kind)
        )
        votes = np.array(votes)
        counts = np.array(counts, np.float64)
        accuracies = estimate_reliabilities(votes, counts)
        feature_names = sorted(set().union(*features))
        feature_matrix = np.array(
            [
                [name in row_features for name in feature_names]
                for row_features in features
            ],
            np.float64,
        )
        coefficients = fit_soft_labels(
            feature_matrix, posteriors(votes, accuracies), counts
        )
        reliabilities[kind] = dict(zip(LABELERS, accuracies.tolist()))
        weights |= zip(feature_names, coefficients.tolist())
    return SpanClassifier(reliabilities, weights)


def _extract_candidates(text: Column, kind: PiiKind) -> Column:
    def build_span(match: Column, well_formed: Column) -> Column:
        return let(
            kind.votes(match, well_formed),
            lambda votes: F.struct(
                F.lit(kind.name).alias("kind"),
                match.start.alias("start"),
                match.end.alias("end"),
                (F.lit(kind.base) & well_formed).alias("base"),
                votes.alias("votes"),
                _extract_features(kind, match, votes).alias("features"),
            ),
        )

    prefiltered_text = F.when(text.contains(kind.needs), text)
    matches = regex_matches(prefiltered_text, kind.pattern, CONTEXT_CHARACTERS)
    return F.transform(
        F.filter(matches, lambda match: kind.plausible(match.value)),
        lambda match: let(
            kind.well_formed(match.value), lambda is_valid: build_span(match, is_valid)
        ),
    )


def _extract_features(kind: PiiKind, match: Column, votes: Column) -> Column:
    """Return low-cardinality categorical features as strings such as `card length=4`."""
    features = {name: votes[i] for i, name in enumerate(LABELERS)} | {
        "supported": F.array_contains(votes, 1),
        "length": F.least(F.floor(F.log2(F.length(match.value))), F.lit(5)),
        "spaced": match.value.contains(" "),
        "opens_sentence": match.before.rlike(r"(?:^|[.!?\n])\s*+\z"),
        "follows_colon": match.before.rlike(r":\s*+\z"),
        "ends_clause": match.after.rlike(r"^(?:[.,;)\n]|\z)"),
    }
    return F.array(
        *(
            F.concat(F.lit(f"{kind.name} {name}="), value.cast("string"))
            for name, value in features.items()
        )
    )

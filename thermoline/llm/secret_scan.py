"""Secret detection using regex patterns and two character-level Markov models (random strings vs. ordinary identifiers).

Only built-in DataFrame functions are used, and scanning requires no shuffle.
"""

import math
from collections import Counter
from dataclasses import dataclass
from string import ascii_letters, digits

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from thermoline.llm.columns import constant, prefix_scan
from thermoline.llm.frames import bounded_sample, store, select_texts

# Regex for each kind of secret. An assigned value (group 2) must have at least MIN_ASSIGNED_LENGTH characters.
PATTERNS = {
    "assign": r"""(?i)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
    "access": r"AKIA[A-Z0-9]{16,}",
    "hex": r"[0123456789abcdef]{24,}",
}
MIN_ASSIGNED_LENGTH = 6
MIN_RANDOM_LENGTH = 16
ALPHABET = ascii_letters + digits + "+/_-"

_KINDS = [*PATTERNS, "random"]
# State 0 represents both the start of a string and any character outside the alphabet.
_NUM_STATES = len(ALPHABET) + 1
_CANDIDATE_PATTERN = f"(?<![{ALPHABET}])[{ALPHABET}]{{{MIN_RANDOM_LENGTH},}}"


@dataclass(frozen=True)
class RandomnessModel:
    """Log-likelihood ratios (random vs. ordinary) for each character bigram."""

    log_ratios: tuple[float, ...]

    def log_likelihood_ratio(self, value: Column) -> Column:
        """Return the string's log-likelihood ratio in nats. Positive values favour the random model."""
        lookup_table = constant(list(self.log_ratios), "array<double>")

        def add_transition(acc: Column, state: Column) -> Column:
            return _make_accumulator(
                state,
                acc["total"]
                + F.get(lookup_table, acc["previous"] * _NUM_STATES + state),
            )

        return F.aggregate(
            _to_markov_states(value),
            _make_accumulator(F.lit(0), F.lit(0.0)),
            add_transition,
        )["total"]


def train_randomness_model(
    samples: DataFrame, smoothing: float = 0.02
) -> RandomnessModel:
    """Fit both Markov models to labelled samples (`value`, `is_random`). Rows containing a null are ignored.

    Transitions are counted in Spark, and there are at most a few thousand distinct ones. `smoothing` is the weight of a
    uniform distribution mixed in so that no single bigram dominates the score. If either class has no samples, the
    model classifies nothing as random.
    """
    sequences = samples.select(
        F.col("is_random").cast("boolean"),
        _to_markov_states(F.col("value")).alias("states"),
    ).dropna()
    bigrams = sequences.selectExpr(
        "is_random",
        "inline(arrays_zip(array_prepend(states, 0), states)) AS (previous, next)",
    )
    bigram_counts = Counter(
        {
            tuple(key): n
            for *key, n in bigrams.dropna().groupBy(bigrams.columns).count().collect()
        }
    )
    totals = Counter()
    for (is_random, prev_state, _), count in bigram_counts.items():
        totals[is_random, prev_state] += count
    if len({is_random for is_random, _ in totals}) < 2:
        return RandomnessModel((0.0,) * _NUM_STATES**2)

    def log_prob(is_random: bool, prev_state: int, next_state: int) -> float:
        prob = (bigram_counts[is_random, prev_state, next_state] + 1 / _NUM_STATES) / (
            totals[is_random, prev_state] + 1
        )
        return math.log((1 - smoothing) * prob + smoothing / _NUM_STATES)

    transitions = (divmod(index, _NUM_STATES) for index in range(_NUM_STATES**2))
    return RandomnessModel(
        tuple(log_prob(True, *pair) - log_prob(False, *pair) for pair in transitions)
    )


def build_training_samples(
    documents: DataFrame, max_documents: int = 1000
) -> DataFrame:
    """Generate labelled samples from a deterministic sample of at most `max_documents` unlabelled documents.

    Negative samples are words and numbers outside any `PATTERNS` match, plus adjacent pairs joined as camelCase or
    snake_case. Positive (random) samples are digests of those pairs in hexadecimal and Base64, including uppercase and
    lowercase variants.
    """
    sample = store(bounded_sample(select_texts(documents), "doc_id", max_documents))
    redacted_text = F.regexp_replace(
        "text", "|".join(f"(?:{pattern})" for pattern in PATTERNS.values()), " "
    )
    words = sample.select(
        F.regexp_extract_all(redacted_text, F.lit("[A-Za-z0-9]+"), 0).alias("words")
    )
    pairs = words.selectExpr(
        "inline(arrays_zip(words, slice(words, 2, size(words)))) AS (first, second)"
    ).dropna()
    pairs = pairs.filter(
        ~F.concat_ws(" ", "first", "second").rlike(r"[A-Za-z]\d+[A-Za-z]")
    ).distinct()
    variant = F.pmod(F.hash("first", "second"), F.lit(4))
    digest = F.md5(F.concat_ws(" ", "first", "second"))
    negatives = F.array(
        "first",
        "second",
        F.concat("first", F.initcap("second")),
        F.concat_ws("_", "first", "second"),
    )
    base64 = F.substring(F.base64(F.unhex(digest)), 1, 21)
    positives = F.array(
        F.substring(digest, 1, 21), base64, F.upper(base64), F.lower(base64)
    )
    labelled = F.stack(
        F.lit(2),
        F.get(negatives, variant),
        F.lit(False),
        F.get(positives, variant),
        F.lit(True),
    )
    return pairs.select(labelled.alias("value", "is_random"))


def find_secrets(
    documents: DataFrame, model: RandomnessModel, min_log_ratio: float = 12.0
) -> DataFrame:
    """Detect secrets, returning `doc_id` and `spans` (`kind`, `start`, `end`) for each input row.

    Offsets are in code points and `end` is exclusive. Each regex in `PATTERNS` yields its leftmost non-overlapping full
    matches. A run of at least `MIN_RANDOM_LENGTH` characters from `ALPHABET` is reported as `random` if its
    log-likelihood ratio is at least `min_log_ratio` and no other span contains it. Spans are sorted by start, then by
    kind in the order listed.

    Null or empty texts have no spans, and long texts are not truncated. `doc_id` is passed through, so it may be null
    or duplicated. Other columns are ignored, and empty input produces empty output.
    """
    patterns = PATTERNS | {"random": _CANDIDATE_PATTERN}
    validators = {
        "assign": lambda match: F.length(F.regexp_extract(match, PATTERNS["assign"], 2))
        >= MIN_ASSIGNED_LENGTH,
        "random": lambda match: model.log_likelihood_ratio(match) >= min_log_ratio,
    }
    matches = select_texts(documents).withColumns(
        {
            kind: F.regexp_extract_all("text", F.lit(pattern), 0)
            for kind, pattern in patterns.items()
        }
    )
    matches = matches.withColumns(
        {
            f"{kind}_passed": F.transform(
                kind, validators.get(kind, lambda _: F.lit(True))
            )
            for kind in patterns
        }
    )
    span_columns = [_spans(kind, pattern) for kind, pattern in patterns.items()]
    sorted_spans = matches.select(
        "doc_id", F.sort_array(F.concat(*span_columns)).alias("spans")
    )

    running_max_end = F.array_prepend(
        prefix_scan(F.col("spans.end"), lambda left, right: F.greatest(left, right)), 0
    )

    def to_output_span(span: Column, prev_max_end: Column) -> Column:
        kind = F.get(F.lit(_KINDS), span["rank"]).alias("kind")
        should_report = (kind != "random") | (span["end"] > prev_max_end)
        return F.when(
            should_report,
            F.struct(kind, span["start"].alias("start"), span["end"].alias("end")),
        )

    return sorted_spans.select(
        "doc_id",
        F.array_compact(F.zip_with("spans", running_max_end, to_output_span)).alias(
            "spans"
        ),
    )


def _spans(kind: str, pattern: str) -> Column:
    """Return spans for the valid matches in column `kind`. End offsets are cumulative sums of gap and match lengths."""
    segment_lengths = F.zip_with(
        F.split("text", pattern),
        kind,
        lambda gap, match: F.length(gap) + F.length(match),
    )

    def build_span(match: Column, end: Column) -> Column:
        start = end - F.length(match)
        rank = F.lit(_KINDS.index(kind))
        return F.struct(start.alias("start"), rank.alias("rank"), end.alias("end"))

    spans = F.zip_with(
        kind, prefix_scan(segment_lengths, lambda left, right: left + right), build_span
    )
    valid_spans = F.array_compact(
        F.zip_with(
            spans, f"{kind}_passed", lambda span, is_valid: F.when(is_valid, span)
        )
    )
    return F.when(F.array_contains(f"{kind}_passed", True), valid_spans).otherwise(
        F.array()
    )


def _to_markov_states(value: Column) -> Column:
    return F.transform(
        F.split(value, ""), lambda character: F.instr(F.lit(ALPHABET), character)
    )


def _make_accumulator(prev_state: Column, total: Column) -> Column:
    return F.struct(prev_state.alias("previous"), total.alias("total"))

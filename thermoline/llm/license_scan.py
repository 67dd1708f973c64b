"""License detection using a positional inverted index of rare words.

The first pass computes the document frequency of each license word. The index stores each template's highest-IDF words
with their positions in the template. In the second pass, each indexed word in a document votes for a template start
position. A position with at least two votes is a candidate: its key phrases are verified and the template is scored.

The index size depends only on the templates, and the index is embedded in the query plan. Only DataFrame functions are
used, and document texts and word arrays are never shuffled.
"""

import math
import re
from collections import defaultdict
from collections.abc import Callable, Sequence
from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from thermoline.llm.columns import constant
from thermoline.llm.frames import select_texts
from thermoline.llm.license_templates import TEMPLATES, LicenseTemplate

# Allow one word of positional tolerance per this many template words, to accommodate inserted names.
WORDS_PER_SLACK = 6

_SEPARATORS = "".join(chr(code) for code in range(128) if not chr(code).isalnum())
_NORMALIZATION_MAP = (
    ascii_uppercase + _SEPARATORS,
    ascii_lowercase + " " * len(_SEPARATORS),
)
_LAYOUTS_SCHEMA = """array<struct<
    label string, slack int, words array<struct<word string, at int, weight double>>,
    phrases array<struct<text string, at int, length int>>>>"""


def find_licenses(
    documents_df: DataFrame,
    templates: Sequence[LicenseTemplate] = TEMPLATES,
    min_score: float = 0.7,
    num_rare_words: int = 4,
) -> DataFrame:
    """Return `doc_id`, `n_words` and the license `matches` (`template`, `label`, `start`, `score`) for each input row.

    Words are runs of ASCII letters, digits and non-ASCII characters, with A-Z lowercased. `template` is an index into
    `templates`, `start` is a zero-based word offset, and `score` is the IDF-weighted fraction of template words found
    near their expected positions. Matches below `min_score` are dropped. The index holds each template's
    `num_rare_words` rarest words, plus the two rarest of its longest key phrase so that no occurrence with all key
    phrases is missed. IDF ties are broken by earliest position.

    Null or empty text has no words or matches, and long text is not truncated. `doc_id` is passed through and may be
    null or duplicated. Other columns are ignored. Empty input produces empty output.
    """
    if not templates:
        raise ValueError("There must be at least one template.")
    words = F.regexp_extract_all(
        F.translate("text", *_NORMALIZATION_MAP), F.lit(r"\S+"), 0
    )
    tokenized_df = select_texts(documents_df).select("doc_id", words.alias("words"))
    idf = _compute_idf(
        tokenized_df,
        {word for template in templates for word in _tokenize(template.text)},
    )
    layouts = [_build_template_layout(template, idf) for template in templates]

    # Pack each vote into a long: the template index in the high 32 bits, the start position plus a bias in the low 32.
    postings = defaultdict(list)
    for template_idx, layout in enumerate(layouts):
        for entry in _select_index_words(layout, num_rare_words):
            postings[entry["word"]].append(
                (template_idx << 32) + (1 << 31) - entry["at"]
            )
    index = constant(postings, "map<string, array<long>>")

    def get_votes(word: Column, pos: Column) -> Column:
        return F.when(
            word.isin(*postings),
            F.transform(F.try_element_at(index, word), lambda posting: posting + pos),
        )

    votes_df = tokenized_df.withColumn(
        "votes",
        F.sort_array(F.flatten(F.array_compact(F.transform("words", get_votes)))),
    )
    candidates = F.array_distinct(
        _filter_with_previous(F.col("votes"), lambda vote, previous: vote == previous)
    )
    layouts_col = constant(layouts, _LAYOUTS_SCHEMA)
    verified = F.filter(
        F.transform(candidates, lambda vote: _verify_candidate(vote, layouts_col)),
        lambda match: match["score"] >= min_score,
    )
    matched_df = votes_df.select(
        "doc_id", F.size("words").cast("long").alias("n_words"), verified.alias("found")
    )

    # Deduplicate nearby matches: an inserted word makes the two parts of one notice vote for adjacent start positions.
    deduped = _filter_with_previous(
        F.col("found"),
        lambda match, previous: previous.isNull()
        | (match["vote"] - previous["vote"] > 2 * match["slack"]),
    )
    matches = F.transform(deduped, lambda match: match.dropFields("vote", "slack"))
    return matched_df.select("doc_id", "n_words", matches.alias("matches"))


def _tokenize(text: str) -> list[str]:
    return re.findall("[^ ]+", text.translate(str.maketrans(*_NORMALIZATION_MAP)))


def _compute_idf(tokenized_df: DataFrame, vocabulary: set[str]) -> dict[str, float]:
    """Compute the smoothed IDF of each vocabulary word. An empty-string sentinel counts the total documents."""
    doc_terms = F.array_distinct(
        F.filter("words", lambda word: word.isin(*sorted(vocabulary)))
    )
    doc_freqs = dict(
        tokenized_df.select(F.explode(F.array_append(doc_terms, "")).alias("word"))
        .groupBy("word")
        .count()
        .collect()
    )
    return {
        word: 1 + math.log((doc_freqs.get("", 0) + 1) / (doc_freqs.get(word, 0) + 1))
        for word in vocabulary
    }


def _build_template_layout(template: LicenseTemplate, idf: dict[str, float]) -> dict:
    """Return the template's label, positional tolerance, and IDF-weighted words and key phrases with their positions."""
    words, phrases = _tokenize(template.text), []
    for phrase in map(_tokenize, template.key_phrases or [template.text]):
        positions = [
            pos for pos in range(len(words)) if words[pos : pos + len(phrase)] == phrase
        ]
        if not phrase or not positions:
            raise ValueError(
                f"A key phrase of '{template.label}' is empty or not part of its text."
            )
        phrases.append(
            {"text": f" {' '.join(phrase)} ", "at": positions[0], "length": len(phrase)}
        )
    return {
        "label": template.label,
        "slack": len(words) // WORDS_PER_SLACK if template.key_phrases else 0,
        "words": [
            {"word": word, "at": pos, "weight": idf[word]}
            for pos, word in enumerate(words)
        ],
        "phrases": phrases,
    }


def _select_index_words(layout: dict, num_rare_words: int) -> list[dict]:
    """Select the template's rarest words, plus the two rarest of its longest key phrase.

    A single-word phrase is indexed twice so that it meets the two-vote threshold.
    """
    by_rarity = sorted(layout["words"], key=lambda entry: -entry["weight"])
    phrase = max(layout["phrases"], key=lambda phrase: phrase["length"])
    phrase_words = (
        [
            entry
            for entry in by_rarity
            if 0 <= entry["at"] - phrase["at"] < phrase["length"]
        ]
        * 2
    )[:2]
    return phrase_words + [
        entry for entry in by_rarity[:num_rare_words] if entry not in phrase_words
    ]


def _verify_candidate(vote: Column, layouts: Column) -> Column:
    """Score the candidate encoded in `vote` against the `words` column. The score is null if a key phrase is missing."""
    template_idx = F.shiftright(vote, 32).cast("int")
    start = (vote % (1 << 32) - (1 << 31)).cast("int")
    layout = F.get(layouts, template_idx)

    def get_window(pos: Column, length: Column | int) -> Column:
        window_start = F.greatest(start + pos - layout["slack"], F.lit(0))
        return F.slice(
            "words",
            window_start + 1,
            F.greatest(start + pos + length + layout["slack"] - window_start, F.lit(0)),
        )

    def has_phrase(phrase: Column) -> Column:
        return F.concat_ws(
            " ", F.lit(""), get_window(phrase["at"], phrase["length"]), F.lit("")
        ).contains(phrase["text"])

    def sum_weights(entries: Column) -> Column:
        return F.aggregate(
            entries, F.lit(0.0), lambda acc, entry: acc + entry["weight"]
        )

    matched_words = F.filter(
        layout["words"],
        lambda entry: F.array_contains(get_window(entry["at"], 1), entry["word"]),
    )
    return F.struct(
        vote.alias("vote"),
        layout["slack"].alias("slack"),
        template_idx.alias("template"),
        layout["label"].alias("label"),
        F.greatest(start, F.lit(0)).cast("long").alias("start"),
        F.when(
            F.forall(layout["phrases"], has_phrase),
            sum_weights(matched_words) / sum_weights(layout["words"]),
        ).alias("score"),
    )


def _filter_with_previous(
    values: Column, predicate: Callable[[Column, Column], Column]
) -> Column:
    """Filter an array by `predicate(value, previous)`, where `previous` is null for the first element."""
    lagged = F.array_prepend(values, None)
    return F.array_compact(
        F.zip_with(
            values,
            lagged,
            lambda value, previous: F.when(predicate(value, previous), value),
        )
    )

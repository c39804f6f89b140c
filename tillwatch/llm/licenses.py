"""Licence notice detection with an exact set-similarity join, using only DataFrame functions.

A text block matches a template if it contains a given fraction of the template's distinct tokens.
The join follows PPJoin (Xiao et al., 2008). Tokens are globally ordered by ascending corpus
frequency, and three filters prune candidate pairs with no false negatives:

- prefix: a block allowed to miss ``k`` tokens must contain one of the template's first ``k + 1``;
- length: the block must contain enough template tokens to reach the minimum overlap;
- position: from the first shared token on, both sides must have enough tokens left to reach it.
"""

from __future__ import annotations

import math
import re
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillwatch.llm.corpus import (
    join_results,
    row_key,
    checkpoint_and_clean_shuffle,
    select_texts,
)
from tillwatch.llm.expressions import (
    ALPHANUMERIC_WORD_PATTERN,
    lower_ascii,
    extract_words,
)
from tillwatch.llm.license_notices import PHRASES, TEMPLATES
from tillwatch.session import broadcast_if_small, local_table

Notices = Sequence[tuple[str, str]]

# Split after a sentence-ending line or at a blank line, so a line-wrapped notice stays in one block.
_BLOCK_END_PATTERN = r"[.!?][ \t\r]*\n|\n[ \t\r]*\n"

_PREFIX_ENTRY_SCHEMA = "token string, position int, template int, label string, wanted array<string>, needed int"


def scan_licenses(
    docs: DataFrame,
    templates: Notices = TEMPLATES,
    phrases: Notices = PHRASES,
    threshold: float = 0.9,
) -> DataFrame:
    """Return ``doc_id``, ``n_words`` and the detected licences for every row, regardless of its id.

    ``n_base`` counts exact matches of ``phrases``, and ``base_labels`` lists their labels.
    ``first_word`` and ``last_word`` are the start positions of the first and last match (null if
    there are none). ``labels`` adds the labels from :func:`find_matching_blocks`, excluding matches
    subsumed by a larger match in the same block. ``score`` is the maximum containment: 1 for an
    exact phrase match and 0 for no match.
    """
    matches = find_matching_blocks(docs, templates, threshold)
    match = F.struct("label", "shared", "containment")
    matches_by_doc = (
        matches.groupBy("doc_id", "row_key", "block")
        .agg(F.collect_set(match).alias("matches"))
        .select("doc_id", "row_key", F.inline(_maximal_matches(F.col("matches"))))
        .groupBy("doc_id", "row_key")
        .agg(
            F.collect_set("label").alias("labels"), F.max("containment").alias("score")
        )
    )

    def scan_phrases(words: Column) -> Column:
        return F.struct(
            F.size(words).alias("n_words"),
            _find_phrase_matches(words, phrases).alias("places"),
        )

    phrase_matches = F.inline(
        F.transform(F.array(_tokenize_column(F.col("text"))), scan_phrases)
    )
    joined, result_col = join_results(
        select_texts(docs).select("*", phrase_matches),
        checkpoint_and_clean_shuffle(matches_by_doc),
        row_key(),
    )
    starts = F.col("places.start")
    base_labels = F.array_distinct("places.label")
    labels = F.coalesce(
        F.array_union(base_labels, F.col(result_col)["labels"]), base_labels
    )
    return joined.select(
        "doc_id",
        F.col("n_words").cast("long"),
        F.size(starts).cast("long").alias("n_base"),
        F.array_min(starts).cast("long").alias("first_word"),
        F.array_max(starts).cast("long").alias("last_word"),
        F.sort_array(base_labels).alias("base_labels"),
        F.sort_array(labels).alias("labels"),
        F.greatest(F.signum(F.size(starts)), F.col(result_col)["score"]).alias("score"),
    )


def find_matching_blocks(
    docs: DataFrame, templates: Notices = TEMPLATES, threshold: float = 0.9
) -> DataFrame:
    """Return every (text block, template) pair whose ``containment`` is at least ``threshold``.

    Each row also has ``doc_id``, ``row_key``, the ``block`` and ``template`` indices, the template's
    ``label`` and the ``shared`` tokens. A template with no tokens never matches.
    """
    if not 0 < threshold <= 1:
        raise ValueError("threshold must be a share above 0")
    texts = select_texts(docs)
    token_sets = [set(_tokenize_notice(text)) for _, text in templates]
    token_order = _sort_tokens_by_frequency(texts, set().union(*token_sets))
    prefix_entries = []
    for template_idx, ((label, _), tokens) in enumerate(zip(templates, token_sets)):
        template_tokens = [token for token in token_order if token in tokens]
        min_overlap = math.ceil(round(threshold * len(template_tokens), 9))
        template = {
            "template": template_idx,
            "label": label,
            "wanted": template_tokens,
            "needed": min_overlap,
        }
        prefix = template_tokens[: len(template_tokens) - min_overlap + 1]
        prefix_entries += [
            {"token": t, "position": p, **template} for p, t in enumerate(prefix)
        ]
    prefix_index = broadcast_if_small(
        local_table(docs.sparkSession, prefix_entries, _PREFIX_ENTRY_SCHEMA)
    )
    prefix_tokens = sorted({entry["token"] for entry in prefix_entries})

    # For each block containing a prefix token, build one array of its template tokens in global order.
    candidate_tokens = F.filter(
        F.array(_tokenize_column(F.col("content"))),
        lambda block_tokens: F.exists(block_tokens, lambda t: t.isin(prefix_tokens)),
    )
    vocabulary = F.lit(token_order).cast("array<string>")
    ordered_tokens = F.transform(
        candidate_tokens,
        lambda block_tokens: F.array_intersect(vocabulary, block_tokens),
    )
    blocks = (
        texts.withColumn("row_key", row_key())
        .select("doc_id", "row_key", F.posexplode(F.split("text", _BLOCK_END_PATTERN)))
        .toDF("doc_id", "row_key", "block", "content")
        .select("doc_id", "row_key", "block", F.explode(ordered_tokens).alias("held"))
    )
    min_overlap = F.col("needed")
    shared_tokens = F.col("shared")
    max_overlap = F.least(
        F.size("held") - F.col("place"), F.size("wanted") - F.col("position")
    )
    return (
        blocks.select("*", F.posexplode("held").alias("place", "token"))
        .join(prefix_index, "token")
        .filter((F.size("held") >= min_overlap) & (max_overlap >= min_overlap))
        .withColumn("shared", F.array_intersect("wanted", "held"))
        # Deduplicate pairs by keeping only the row for the first shared token.
        .filter(
            (shared_tokens[0] == F.col("token"))
            & (F.size(shared_tokens) >= min_overlap)
        )
        .withColumn("containment", F.size(shared_tokens) / F.size("wanted"))
        .select(
            "doc_id", "row_key", "block", "template", "label", "shared", "containment"
        )
    )


def _sort_tokens_by_frequency(texts: DataFrame, vocabulary: set[str]) -> list[str]:
    """Sort the template tokens by ascending corpus frequency. Other tokens can never match."""
    tokens = texts.select(F.explode(_tokenize_column(F.col("text"))).alias("token"))
    counts_df = (
        tokens.filter(F.col("token").isin(sorted(vocabulary))).groupBy("token").count()
    )
    counts = dict(counts_df.collect())
    return sorted(vocabulary, key=lambda token: (counts.get(token, 0), token))


def _maximal_matches(matches: Column) -> Column:
    def subsumes(other: Column, match: Column) -> Column:
        is_subset = F.size(F.array_except(match["shared"], other["shared"])) == 0
        return is_subset & (F.size(other["shared"]) > F.size(match["shared"]))

    return F.filter(
        matches, lambda match: ~F.exists(matches, lambda other: subsumes(other, match))
    )


def _find_phrase_matches(words: Column, phrases: Notices) -> Column:
    def find_occurrences(label: str, phrase: list[str]) -> Column:
        def match_at(word: Column, start: Column) -> Column:
            is_match = F.slice(words, start + 1, len(phrase)) == F.lit(phrase)
            occurrence = F.struct(start.alias("start"), F.lit(label).alias("label"))
            return F.when((word == phrase[0]) & is_match, occurrence)

        has_all_words = F.forall(
            F.lit(phrase), lambda word: F.array_contains(words, word)
        )
        return F.when(has_all_words, F.array_compact(F.transform(words, match_at)))

    occurrences = [
        find_occurrences(label, _tokenize_notice(text))
        for label, text in phrases
        if _tokenize_notice(text)
    ]
    occurrence_arrays = F.array(*occurrences).cast(
        "array<array<struct<start: int, label: string>>>"
    )
    return F.flatten(F.array_compact(occurrence_arrays))


def _tokenize_column(text: Column) -> Column:
    return extract_words(lower_ascii(text), ALPHANUMERIC_WORD_PATTERN)


def _tokenize_notice(notice: str) -> list[str]:
    return re.findall(ALPHANUMERIC_WORD_PATTERN, notice.encode().lower().decode())

"""Rule-based quality filtering, using only DataFrame functions.

Boilerplate such as menus, footers and notices appears as lines shared by many documents from the
same host. These lines are removed, and documents with too little text remaining are rejected.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillwatch.llm.corpus import join_results, row_key, checkpoint_and_clean_shuffle
from tillwatch.llm.expressions import WHITESPACE_WORD_PATTERN, let, extract_words
from tillwatch.session import broadcast_if_small
from tillwatch.validation import require_columns


@dataclass(frozen=True)
class QualityThresholds:
    """Thresholds for rejecting documents and removing boilerplate lines."""

    # A document must meet both thresholds before line removal.
    min_words: int = 50
    max_repeat_percent: int = 50
    # A line is removed if its document frequency within its host exceeds both thresholds.
    max_documents: int = 5
    max_host_share: float = 0.01
    # A document with removed lines is depleted if it retains fewer than ``min_words`` words, or less
    # than this fraction of its original words.
    min_share_left: float = 0.5


def apply_quality_rules(
    docs: DataFrame,
    host_col: str = "source",
    limits: QualityThresholds = QualityThresholds(),
) -> DataFrame:
    """Add the :func:`with_text_statistics` columns, cleaned text and a ``kept`` flag to every row.

    ``clean_text`` omits the lines found by :func:`frequent_line_removals`, which are counted in
    ``n_removed_lines`` and ``n_removed_words``; a null text stays null. A document is kept unless
    too little text remains (``depleted``) or the original is too short or repetitive
    (``base_failed``).
    """
    removals = frequent_line_removals(docs, host_col, limits)
    joined, result_col = join_results(
        with_text_statistics(docs), removals, row_key(host_col)
    )
    removed = F.col(result_col)
    n_words = F.col("n_words")
    n_repeat_words = F.col("n_repeat_words")
    base_failed = (n_words < limits.min_words) | (
        100 * n_repeat_words > limits.max_repeat_percent * n_words
    )
    min_remaining_words = F.greatest(
        F.lit(limits.min_words), limits.min_share_left * n_words
    )
    is_depleted = F.coalesce(
        n_words - removed["words"] < min_remaining_words, F.lit(False)
    )
    clean_text = let(
        F.split("text", "\n"), lambda lines: _remove_lines(lines, removed["numbers"])
    )
    output_columns = {
        "clean_text": F.when(removed.isNotNull(), clean_text).otherwise(F.col("text")),
        "n_removed_lines": F.coalesce(F.array_size(removed["numbers"]), F.lit(0)).cast(
            "long"
        ),
        "n_removed_words": F.coalesce(removed["words"], F.lit(0)),
        "base_failed": base_failed,
        "depleted": is_depleted,
        "kept": ~base_failed & ~is_depleted,
    }
    return joined.withColumns(output_columns).drop(result_col)


def with_text_statistics(docs: DataFrame) -> DataFrame:
    """Add per-document statistics computed from the text alone.

    ``n_words`` counts the words split on ASCII whitespace, and ``word_chars`` their code points.
    ``n_symbols`` counts the characters ``#*$%&|<>``. ``n_dup_lines`` counts non-blank lines that
    duplicate an earlier line. ``n_repeat_words`` counts the words covered by repeated trigrams.
    """
    require_columns(docs, ["text"], "documents")
    text = F.coalesce("text", F.lit(""))
    non_blank_lines = F.filter(
        F.split(text, "\n"), lambda line: line.rlike(WHITESPACE_WORD_PATTERN)
    )

    def compute_statistics(words: Column) -> Column:
        counts = {
            "n_words": F.size(words),
            "word_chars": F.length(F.array_join(words, "")),
            "n_symbols": F.regexp_count(text, F.lit(r"[#*$%&|<>]")),
            "n_dup_lines": let(
                non_blank_lines,
                lambda lines: F.size(lines) - F.size(F.array_distinct(lines)),
            ),
            "n_repeat_words": _repeated_words(words, 3),
        }
        return F.struct(
            *(count.cast("long").alias(name) for name, count in counts.items())
        )

    statistics = F.inline(F.transform(F.array(extract_words(text)), compute_statistics))
    return docs.drop(*docs.select(statistics).columns).select("*", statistics)


def frequent_line_removals(
    docs: DataFrame,
    host_col: str = "source",
    limits: QualityThresholds = QualityThresholds(),
) -> DataFrame:
    """Return each affected document's zero-based line ``numbers`` to remove and their total ``words``.

    Lines are normalized before comparison: lowercased, with numbers replaced by 0 and ASCII
    punctuation and extra whitespace stripped. Blank lines are never removed. Documents are counted
    by distinct ``doc_id``, so duplicate rows count once and all rows with a null id count as one
    document. A null host is treated as a host of its own.
    """
    require_columns(docs, ["doc_id", "text", host_col], "documents")
    hashed_docs = checkpoint_and_clean_shuffle(
        docs.select(
            "doc_id",
            row_key(host_col).alias("row_key"),
            F.xxhash64(host_col).alias("host"),
            F.transform(F.split("text", "\n"), _describe_line).alias("lines"),
        )
    )
    lines = (
        hashed_docs.select("*", F.inline("lines"))
        .drop("lines")
        .filter(F.col("words") > 0)
    )
    return checkpoint_and_clean_shuffle(
        lines.join(
            _frequent_lines(hashed_docs, lines, limits), ["host", "line"], "left_semi"
        )
        .distinct()
        .groupBy("doc_id", "row_key")
        .agg(F.collect_list("number").alias("numbers"), F.sum("words").alias("words"))
    )


def _frequent_lines(
    hashed_docs: DataFrame, lines: DataFrame, limits: QualityThresholds
) -> DataFrame:
    """Return the (``host``, ``line``) pairs whose document frequency exceeds ``limits``.

    Including ``doc_id`` in the first shuffle key spreads hot lines across partitions before counting.
    """
    doc_frequencies = (
        lines.select("host", "line", "doc_id")
        .distinct()
        .groupBy("host", "line")
        .count()
    )
    candidates = checkpoint_and_clean_shuffle(
        doc_frequencies.filter(F.col("count") > limits.max_documents)
    )
    docs_by_host = hashed_docs.select("host", "doc_id").distinct().groupBy("host")
    with_host_counts = candidates.join(
        checkpoint_and_clean_shuffle(docs_by_host.agg(F.count("*").alias("documents"))),
        "host",
    )
    frequent = with_host_counts.filter(
        F.col("count") > limits.max_host_share * F.col("documents")
    )
    return broadcast_if_small(
        checkpoint_and_clean_shuffle(frequent.select("host", "line"))
    )


def _describe_line(line: Column, number: Column) -> Column:
    normalized = F.trim(F.regexp_replace(F.lower(line), r"[\s\p{Punct}]+", " "))
    return F.struct(
        number.alias("number"),
        F.xxhash64(F.regexp_replace(normalized, "[0-9]+", "0")).alias("line"),
        F.regexp_count(line, F.lit(WHITESPACE_WORD_PATTERN)).alias("words"),
    )


def _remove_lines(lines: Column, line_numbers: Column) -> Column:
    remaining_numbers = F.array_except(
        F.sequence(F.lit(0), F.size(lines) - 1), line_numbers
    )
    return F.array_join(
        F.transform(remaining_numbers, lambda number: lines[number]), "\n"
    )


def _repeated_words(words: Column, ngram_size: int) -> Column:
    """Count the words in repeated n-grams. Sorting makes duplicates adjacent, so this is O(n log n)."""

    def build_ngram(_: Column, start: Column) -> Column:
        ngram = F.concat_ws(
            " ", *(words[start + offset] for offset in range(ngram_size))
        )
        return F.struct(ngram.alias("run"), start.alias("start"))

    def find_duplicate_starts(ngrams: Column) -> Column:
        def is_duplicate(entry: Column, idx: Column) -> Column:
            return entry["run"].isin(
                F.get(ngrams, idx - 1)["run"], F.get(ngrams, idx + 1)["run"]
            )

        return F.filter(ngrams, is_duplicate)["start"]

    first_words = F.slice(
        words, 1, F.greatest(F.size(words) - ngram_size + 1, F.lit(0))
    )
    starts = let(
        F.sort_array(F.transform(first_words, build_ngram)), find_duplicate_starts
    )
    covered_positions = F.flatten(
        F.transform(starts, lambda start: F.sequence(start, start + ngram_size - 1))
    )
    return F.size(F.array_distinct(covered_positions))

"""Quality filtering: remove per-host boilerplate lines and flag low-quality documents."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from railtally.llm.corpus import (
    IDENTITY_COLUMNS,
    PassthroughColumns,
    with_identity_columns,
    without_broadcast,
)
from railtally.llm.expressions import (
    WORD_PATTERN,
    total_span_length,
    let,
    merge_spans,
    null_to_empty,
    words,
)
from railtally.llm.scratch import settle
from railtally.operators.joins import lookup_join

SYMBOL_PATTERN = r"[#*$%&|<>]"
REPEAT_WINDOW = 8


def apply_quality_rules(
    docs: DataFrame,
    host: str = "source",
    max_line_documents: int = 10,
    max_line_share: float = 0.01,
    min_words: int = 20,
    max_repeat_percent: int = 30,
    max_removed_percent: int = 50,
) -> DataFrame:
    """Remove boilerplate lines from ``text`` and flag documents that pass the rules as ``kept``.

    Lines are compared after lowercasing, replacing numbers with 0 and normalizing whitespace. A
    line is boilerplate for a host if it appears in more than ``max_line_documents`` of the host's
    distinct documents and in more than ``max_line_share`` of them. Exact duplicates count once, so
    a page that is only mirrored keeps its lines and is left to deduplication.

    ``n_words``, ``word_chars``, ``n_symbols``, ``n_dup_lines`` and ``n_repeat_words`` (words in
    8-word windows repeated within the document) are computed on the original text. ``base_failed``
    is set if that text is below ``min_words`` or above ``max_repeat_percent``. ``depleted`` is set
    if boilerplate removal, reported in ``n_removed_lines`` and ``n_removed_words``, leaves fewer
    than ``min_words`` or removes more than ``max_removed_percent`` of the words. ``kept`` is true
    when neither flag is set.

    All rows and extra columns are preserved; output columns overwrite input columns of the same
    name. Null or empty text is left unchanged and fails the rules. Null hosts are treated as one
    host. Null ids and duplicate rows get no special handling, and texts are never truncated.
    """
    passthrough = PassthroughColumns(docs, "doc_id", "text", host)
    keyed_docs = with_identity_columns(
        passthrough.rows.withColumn("host_hash", F.xxhash64(host))
    )
    doc_keys = [*IDENTITY_COLUMNS, "host_hash"]

    lines = settle(_hash_lines(keyed_docs, doc_keys))
    boilerplate = settle(_frequent_lines(lines, max_line_documents, max_line_share))
    removals = settle(
        lines.join(boilerplate, ["host_hash", "line_hash"], "left_semi")
        .distinct()
        .groupBy(*doc_keys)
        .agg(
            F.collect_list("line_no").alias("removed"),
            F.sum("line_words").alias("lost"),
        )
    )

    metrics = F.inline(F.array(let(words("text"), _quality_metrics)))
    docs_with_metrics = keyed_docs.select("*", metrics).join(
        without_broadcast(removals), doc_keys, "left"
    )
    n_words = F.col("n_words")
    n_removed = F.coalesce("lost", F.lit(0))
    too_repetitive = 100 * F.col("n_repeat_words") > max_repeat_percent * n_words
    base_failed = (n_words < min_words) | too_repetitive
    too_few_words_left = (n_words - n_removed < min_words) | (
        100 * n_removed > max_removed_percent * n_words
    )
    depleted = (n_removed > 0) & too_few_words_left
    return passthrough.deliver(
        docs_with_metrics,
        *("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"),
        text=F.when(n_removed > 0, _remove_lines("text", "removed")).otherwise(
            F.col("text")
        ),
        n_removed_lines=F.coalesce(F.array_size("removed"), F.lit(0)).cast("long"),
        n_removed_words=n_removed,
        base_failed=base_failed,
        depleted=depleted,
        kept=~base_failed & ~depleted,
    )


def _hash_lines(docs: DataFrame, doc_keys: list[str]) -> DataFrame:
    """Return one row per non-blank line, with its line number, hash and word count."""
    normalized_lines = F.split(F.regexp_replace(F.lower("text"), "[0-9]+", "0"), "\n")

    def summarize_line(line_words: Column) -> Column:
        return F.struct(
            F.xxhash64(line_words).alias("line_hash"),
            F.size(line_words).alias("line_words"),
        )

    line_summaries = F.transform(
        normalized_lines, lambda line: let(words(line), summarize_line)
    )
    lines = docs.select(
        *doc_keys, F.posexplode(line_summaries).alias("line_no", "line")
    )
    return lines.select(*doc_keys, "line_no", "line.*").filter(F.col("line_words") > 0)


def _frequent_lines(
    lines: DataFrame, max_documents: int, max_share: float
) -> DataFrame:
    # The distinct count shuffles by document first, so a hot host or line does not skew one task.
    doc_count = F.count_distinct("text_hash")
    host_counts = lines.groupBy("host_hash").agg(doc_count.alias("on_host"))
    line_counts = lines.groupBy("host_hash", "line_hash").agg(
        doc_count.alias("with_line")
    )
    frequent = lookup_join(
        line_counts.filter(F.col("with_line") > max_documents),
        host_counts,
        ["host_hash"],
    )
    frequent = frequent.filter(F.col("with_line") > max_share * F.col("on_host"))
    return frequent.select("host_hash", "line_hash")


def _remove_lines(text_col: str, line_numbers_col: str) -> Column:
    def join_remaining_lines(lines: Column) -> Column:
        kept_indices = F.array_except(
            F.sequence(F.lit(0), F.size(lines) - 1), line_numbers_col
        )
        return F.array_join(F.transform(kept_indices, lambda i: lines[i]), "\n")

    return let(F.split(text_col, "\n"), join_remaining_lines)


def _quality_metrics(text_words: Column) -> Column:
    text = null_to_empty("text")
    lines = F.filter(F.split(text, "\n"), lambda line: line.rlike(WORD_PATTERN))
    metrics = {
        "n_words": F.size(text_words),
        "word_chars": F.length(F.array_join(text_words, "")),
        "n_symbols": F.regexp_count(text, F.lit(SYMBOL_PATTERN)),
        "n_dup_lines": let(lines, _count_duplicates),
        "n_repeat_words": _words_in_recurring_windows(text_words),
    }
    return F.struct(
        *(value.cast("long").alias(name) for name, value in metrics.items())
    )


def _count_duplicates(values: Column) -> Column:
    return F.size(values) - F.size(F.array_distinct(values))


def _words_in_recurring_windows(text_words: Column) -> Column:
    """Count the words covered by windows that occur more than once in the document.

    Windows are sorted and compared as text, but only if at least two of them have the same hash.
    """
    starts = F.sequence(F.lit(1), F.size(text_words) - REPEAT_WINDOW + 1)

    def hash_windows(word_hashes: Column) -> Column:
        return F.transform(
            starts, lambda start: F.xxhash64(F.slice(word_hashes, start, REPEAT_WINDOW))
        )

    def build_window(start: Column) -> Column:
        content = F.array_join(F.slice(text_words, start, REPEAT_WINDOW), " ")
        return F.struct(content.alias("content"), start.alias("at"))

    def find_duplicate_starts(sorted_windows: Column) -> Column:
        def has_duplicate(window: Column, i: Column) -> Column:
            return window["content"].isin(
                *(F.get(sorted_windows, i + offset)["content"] for offset in (-1, 1))
            )

        return F.filter(sorted_windows, has_duplicate)["at"]

    window_hashes = let(
        F.transform(text_words, lambda word: F.xxhash64(word)), hash_windows
    )
    duplicate_starts = let(
        F.sort_array(F.transform(starts, build_window)), find_duplicate_starts
    )
    return (
        F.when(F.size(text_words) <= REPEAT_WINDOW, 0)
        .when(let(window_hashes, _count_duplicates) == 0, 0)
        .otherwise(let(duplicate_starts, _words_in_windows))
    )


def _words_in_windows(starts: Column) -> Column:
    return total_span_length(
        merge_spans(starts, F.transform(starts, lambda start: start + REPEAT_WINDOW))
    )

"""Mix data sources to target weights by upsampling and downsampling their documents."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from railtally.llm.corpus import PassthroughColumns
from railtally.llm.expressions import word_count
from railtally.llm.scratch import settle, materialize_with_metrics, temporary_table
from railtally.operators.ordered import slice_ordered_groups

# Weights keyed by source name, or a sequence assigned round-robin to the sorted sources.
Weights = Mapping[str | None, float] | Sequence[float]


def sample_copy_counts(
    docs: DataFrame,
    weights: Weights,
    total_share: float = 1.0,
    max_repeats: int = 3,
    size: str | None = None,
    seed: int = 0,
    tolerance: float = 0.01,
    attempts: int = 32,
) -> DataFrame:
    """Sample the number of ``copies`` of each document to include in the mix.

    Document size comes from the column named by ``size``, such as a token count, and defaults to
    the word count. A budget of ``total_share`` times the corpus size is allocated by weight. Each
    ``target`` is capped at ``max_repeats`` times ``source_size``, and the excess is redistributed
    by weight. ``rate`` is ``target / source_size``. A document gets ``floor(rate)`` copies, plus
    one with probability equal to the fractional part. Sampling uses a hash of ``seed``, ID and
    text, so it is deterministic across reruns and task retries.

    A source with few documents or skewed sizes can miss its target widely by chance. Each source
    is therefore split in half, and each half is sampled with ``attempts`` seeds. The first pair of
    samples whose total is within ``tolerance`` is accepted, falling back to the closest pair. This
    rejective sampling (Fuller, 2009) biases the inclusion probability of documents that make up a
    large part of their source; ``attempts=1`` keeps the probabilities exact.

    All rows and other columns are preserved; output columns overwrite those with the same name.
    Sources are sorted by code point, with null treated as one source and sorted last. Sources with
    no weight or zero size get no copies. Null texts and sizes count as 0, and long texts count in
    full. Rows with null IDs are sampled by text. Duplicate rows all count and get the same result.
    """
    if attempts < 1:
        raise ValueError("a draw needs at least one attempt")
    passthrough = PassthroughColumns(
        docs, "doc_id", "text", "source", *([size] if size else [])
    )
    keyed_df = passthrough.rows.withColumns(
        {
            "size": (
                F.coalesce(size, F.lit(0)).cast("long") if size else word_count("text")
            ),
            "source_key": F.struct("source"),
            "ticket": F.xxhash64(F.lit(seed), "doc_id", "text"),
        }
    )
    with temporary_table(keyed_df.select("source_key", "size", "ticket")) as hashes_df:
        sizes_df = settle(
            hashes_df.groupBy("source_key").agg(F.sum("size").alias("source_size"))
        )
        rates_df = _compute_target_sizes(
            _with_source_weights(sizes_df, weights), total_share, max_repeats
        )
        sources_df = settle(
            _with_accepted_attempts(rates_df, hashes_df, tolerance, attempts)
        )
    joined_df = keyed_df.join(sources_df, "source_key")
    copies = _sample_copy_count(F.col("attempts")[_half()])
    return passthrough.deliver(
        joined_df, "size", "source_size", "target", "rate", copies=copies
    )


def mix_sources(docs: DataFrame, weights: Weights, **options) -> DataFrame:
    """Explode :func:`sample_copy_counts` output into one row per copy, numbered by ``copy_no``."""
    copy_numbers = F.when(F.col("copies") > 0, F.sequence(F.lit(1), "copies"))
    return sample_copy_counts(docs, weights, **options).withColumn(
        "copy_no", F.explode(copy_numbers)
    )


def _with_source_weights(sizes_df: DataFrame, weights: Weights) -> DataFrame:
    is_mapping = isinstance(weights, Mapping)
    values = [float(weight) for weight in (weights.values() if is_mapping else weights)]
    if not values or min(values) < 0:
        raise ValueError("a mix needs weights, and none may be negative")
    source = F.col("source_key.source")
    if is_mapping:
        matches = F.array(*(source.eqNullSafe(name) for name in weights))
        weight_idx = (F.array_position(matches, True) - 1).cast("int")
    else:
        ordered = slice_ordered_groups(sizes_df, [], source.isNull(), source)
        sizes_df = ordered.with_running_sum("number", F.lit(1)).rows
        weight_idx = ((F.col("number") - 1) % len(values)).cast("int")
    weight = F.coalesce(F.get(F.lit(values), weight_idx), F.lit(0.0)).alias("weight")
    return sizes_df.select("source_key", "source_size", weight)


def _compute_target_sizes(
    sources_df: DataFrame, total_share: float, max_repeats: int
) -> DataFrame:
    """Allocate by water-filling: raise the size per unit weight until no more sources hit a cap."""
    sources_df, totals = materialize_with_metrics(sources_df, size=F.sum("source_size"))
    weight = F.col("weight")
    max_size = F.col("source_size") * float(max_repeats)
    scale = 0.0
    while True:
        is_capped = weight * scale >= max_size
        capped_size, uncapped_weight = sources_df.agg(
            F.sum(F.when(is_capped, max_size).otherwise(0.0)),
            F.sum(F.when(~is_capped, weight)),
        ).first()
        next_scale = (
            (total_share * totals["size"] - capped_size) / uncapped_weight
            if uncapped_weight
            else scale
        )
        if next_scale <= scale:
            break
        scale = next_scale
    target = F.least(weight * scale, max_size)
    rate = F.coalesce(F.try_divide(target, "source_size"), F.lit(0.0))
    return settle(
        sources_df.withColumns({"target": target, "rate": rate}).drop("weight")
    )


def _sample_copy_count(attempt: Column) -> Column:
    uniform = F.shiftrightunsigned(F.xxhash64("ticket", attempt), 11) / 2.0**53
    base_copies = F.floor("rate")
    return base_copies + (uniform < F.col("rate") - base_copies).cast("long")


def _half() -> Column:
    return F.pmod("ticket", F.lit(2)).cast("int")


def _with_accepted_attempts(
    rates_df: DataFrame, hashes_df: DataFrame, tolerance: float, attempts: int
) -> DataFrame:
    """Add an ``attempts`` column with the accepted attempt for each half of a source.

    All attempts are aggregated in a single pass without reading the text.
    """
    target = F.col("target")
    totals = F.array(
        *(F.sum(F.col("size") * _sample_copy_count(F.lit(n))) for n in range(attempts))
    )

    def get_totals(half: int) -> Column:
        half_totals = F.max(F.when(F.col("half") == half, F.col("totals")))
        return F.coalesce(half_totals, F.array(F.lit(0).cast("long")))

    def find_best_pair(even_total: Column, i: Column) -> Column:
        def score_pair(odd_total: Column, j: Column) -> Column:
            # All pairs within the tolerance tie, so the first one is selected.
            error = F.greatest(
                F.abs(even_total + odd_total - target), tolerance * target
            )
            return F.struct(error.alias("miss"), F.array(i, j).alias("attempts"))

        return F.array_min(F.transform("odd", score_pair))

    accepted = F.array_min(F.transform("even", find_best_pair))["attempts"]
    return (
        hashes_df.join(rates_df, "source_key")
        .groupBy(*rates_df.columns, _half().alias("half"))
        .agg(totals.alias("totals"))
        .groupBy(*rates_df.columns)
        .agg(get_totals(0).alias("even"), get_totals(1).alias("odd"))
        .select(*rates_df.columns, accepted.alias("attempts"))
    )

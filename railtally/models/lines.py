"""Predict each planned run's line from historical delay records, since the timetable omits it."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from railtally.functions.basics import is_non_empty
from railtally.operators.joins import lookup_join
from railtally.sources.inputs import read_tables
from railtally.workspace import materialize

# Join keys for matching a plan to historical runs, from most to least predictive.
MATCH_KEYS = (
    ("trn_no", "dptre_stn_nm", "arvl_stn_nm"),
    ("trn_no",),
    ("dptre_stn_nm", "arvl_stn_nm"),
    ("arvl_stn_nm",),
    ("dptre_stn_nm",),
)


def with_predicted_line(plans: DataFrame, delays: DataFrame) -> DataFrame:
    """Add ``predicted_line``, the most frequent line among past runs on the best matching key.

    Unmatched plans fall back to the most frequent line overall. Ties are broken by ascending line
    name, and empty key values never match.
    """
    key_cols = [F.nullif(F.col(name), F.lit("")).alias(name) for name in MATCH_KEYS[0]]
    line_counts = materialize(
        delays.filter(is_non_empty("mrnt_nm")).groupBy(*key_cols, "mrnt_nm").count()
    )
    candidate_cols = [f"_guess_{i}" for i in range(len(MATCH_KEYS))]
    joined = plans
    for keys, candidate_col in zip(MATCH_KEYS, candidate_cols):
        joined = lookup_join(
            joined, _most_frequent_line(line_counts, keys, candidate_col), keys, "left"
        )
    fallback = F.lit(_most_frequent_line(line_counts, (), "line").first().line).cast(
        "string"
    )
    return joined.select(
        *plans.columns, F.coalesce(*candidate_cols, fallback).alias("predicted_line")
    )


def _most_frequent_line(
    line_counts: DataFrame, keys: tuple[str, ...], output_col: str
) -> DataFrame:
    totals = line_counts.groupBy(*keys, "mrnt_nm").agg(F.sum("count").alias("count"))
    top_line = F.min_by("mrnt_nm", F.struct(-F.col("count"), "mrnt_nm"))
    return totals.groupBy(*keys).agg(top_line.alias(output_col))


def query_line_name_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the line for each planned run."""
    plans, delays = read_tables(spark, data_dir, "run_plans", "train_delay")
    return with_predicted_line(plans, delays).select("src_seq", "predicted_line")

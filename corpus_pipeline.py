"""Build a training mix from raw documents: filter, deduplicate, decontaminate and resample.

Each stage consumes the previous stage's output. Results are materialized in the shared scratch
directory, so losing an executor only recomputes a few tasks of one stage. All stages but the last
preserve their input columns. Nulls, duplicate rows and other edge cases are handled as documented
by each stage's operator, and empty input produces empty output.
"""

import argparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from railtally.llm.corpus import PassthroughColumns, read_corpus_table
from railtally.llm.decontamination import drop_contaminated
from railtally.llm.expressions import WORD_PATTERN
from railtally.llm.mixing import mix_sources
from railtally.llm.quality import apply_quality_rules
from railtally.llm.queries import SOURCE_WEIGHTS
from railtally.llm.scratch import materialize_to
from railtally.llm.simhash import drop_near_duplicates
from railtally.llm.suffix_tree import remove_repeated_passages
from railtally.session import build_session
from railtally.workspace import IterationScratch, new_scratch_path, scratch_scope


def keep_good_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Strip per-source boilerplate and drop null, short, repetitive or boilerplate-heavy texts."""
    passthrough = PassthroughColumns(docs, "doc_id", "text", "source")
    return _restore_with_updated_n_chars(
        passthrough, apply_quality_rules(passthrough.rows).filter("kept")
    )


def keep_one_of_each_group(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop exact and near duplicates, keeping the row with the smallest ID in each cluster."""
    return drop_near_duplicates(docs, shingle_words=4, max_distance=4)


def cut_repeated_passages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove previously seen passages of 20+ words and drop documents that lose every word."""
    passthrough = PassthroughColumns(docs, "doc_id", "text")
    deduplicated = remove_repeated_passages(passthrough.rows, min_words=20)
    is_unchanged = F.size("removed_spans") == 0
    return _restore_with_updated_n_chars(
        passthrough,
        deduplicated.filter(is_unchanged | F.col("text").rlike(WORD_PATTERN)),
    )


def keep_uncontaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents with at least 5% of their text in the ``benchmark`` table of ``sf_dir``."""
    passthrough = PassthroughColumns(docs, "doc_id", "text")
    benchmark = read_corpus_table(spark, sf_dir, "benchmark")
    return passthrough.deliver(
        drop_contaminated(passthrough.rows, benchmark, window_words=13)
    )


def mix_to_weights(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Resample documents by source weight, numbering each document's copies in ``copy_no``."""
    passthrough = PassthroughColumns(docs, "doc_id", "text", "source")
    return passthrough.deliver(
        mix_sources(passthrough.rows, SOURCE_WEIGHTS, max_repeats=3), "copy_no"
    )


STAGES = [
    ("quality_rules", keep_good_documents),
    ("simhash_near_dedup", keep_one_of_each_group),
    ("substring_dedup", cut_repeated_passages),
    ("benchmark_decontamination", keep_uncontaminated),
    ("source_mixing", mix_to_weights),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` table in ``sf_dir`` and return the training mix.

    A stage's intermediate tables are deleted when it finishes, and its output when the next stage
    does. This limits scratch usage to one stage's input, intermediate tables and output.
    """
    docs = read_corpus_table(spark, sf_dir, "documents")
    scratch = IterationScratch(spark)
    for name, stage in STAGES:
        with scratch.step():
            output_path = new_scratch_path(spark, name)
            with scratch_scope(spark):
                docs = materialize_to(stage(spark, docs, sf_dir), output_path)
    return docs


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(description=__doc__.splitlines()[0])
    parser.add_argument(
        "inputs", help="folder with documents.parquet and benchmark.parquet"
    )
    parser.add_argument("output", help="new folder for the mix")
    args = parser.parse_args(argv)
    run(build_session("corpus pipeline"), args.inputs).write.parquet(args.output)


def _restore_with_updated_n_chars(
    passthrough: PassthroughColumns, df: DataFrame
) -> DataFrame:
    """Restore the stage's input columns and recompute ``n_chars``, if present, from the new text."""
    docs = passthrough.deliver(df)
    if "n_chars" not in docs.columns:
        return docs
    return docs.withColumn(
        "n_chars", F.length("text").cast(docs.schema["n_chars"].dataType)
    )


if __name__ == "__main__":
    main()

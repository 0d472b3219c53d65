"""Corpus table helpers and the document identity rules shared by all operators.

A document consists of a ``doc_id`` and a ``text``. Documents are ordered by id, nulls last, with
ties broken by text hash. Rows that match on both are duplicates of the same document: they have
the same sort position and get the same result.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from railtally.workspace import escape_glob

# Composite key that identifies a document and defines its sort order. Neither column is ever null.
IDENTITY_COLUMNS = ["doc_order", "text_hash"]

_MAX_LONG = 2**63 - 1


def read_corpus_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{escape_glob(data_dir)}/{name}.parquet")


def with_identity_columns(docs: DataFrame) -> DataFrame:
    """Add the columns in :data:`IDENTITY_COLUMNS`."""
    doc_order = F.coalesce(F.col("doc_id").cast("long"), F.lit(_MAX_LONG))
    return docs.withColumns({"doc_order": doc_order, "text_hash": F.xxhash64("text")})


def without_broadcast(df: DataFrame) -> DataFrame:
    """Hint a sort-merge join, to avoid broadcasting a DataFrame that grows with the corpus."""
    return df.hint("merge")


class PassthroughColumns:
    """Passes unused columns through an operator, regardless of their names.

    In ``rows`` they are renamed to the aliases in ``extras``, which avoids collisions with the
    operator's intermediate columns.
    """

    def __init__(self, table: DataFrame, *used: str):
        self._names = {
            name if name in used else f"_extra_{i}": name
            for i, name in enumerate(table.columns)
        }
        self.extras = [name for name in self._names if name not in used]
        self.rows = table.toDF(*self._names)

    def deliver(self, df: DataFrame, /, *kept: str, **derived: Column) -> DataFrame:
        """Select the input columns, then the results. A result replaces a same-named column."""
        results = {name: F.col(name) for name in kept} | derived
        columns = {
            name.lower(): (name, F.col(alias)) for alias, name in self._names.items()
        }
        columns |= {name: (name, value) for name, value in results.items()}
        # Rename last, or Spark may resolve an input column reference to a result of the same name.
        projection = (
            value.alias(f"_{i}") for i, (_, value) in enumerate(columns.values())
        )
        return df.select(*projection).toDF(*(name for name, _ in columns.values()))

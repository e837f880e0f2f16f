"""Read the corpus tables and provide the document representation shared by all operators."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shoptrail.sources.tables import table_path


def read_corpus_table(
    spark: SparkSession, data_dir: str, table: str = "documents"
) -> DataFrame:
    """Read ``documents``, ``labels``, ``benchmark`` or ``conversations`` from a data directory."""
    return spark.read.parquet(table_path(data_dir, table))


def sanitize_text(text: Column | str = "text") -> Column:
    """Replace null with an empty string and invalid UTF-8 bytes with U+FFFD."""
    return F.make_valid_utf8(F.coalesce(text, F.lit("")))


def row_key(id_column: str = "doc_id") -> Column:
    """Hash a row's id and text into a key that distinguishes rows even when ids are null or duplicated."""
    return F.xxhash64(F.col(id_column).cast("long"), sanitize_text())


def select_keyed_texts(df: DataFrame, id_column: str = "doc_id") -> DataFrame:
    """Select only ``row_key``, the id and ``text``, to avoid name collisions with an operator's internal columns."""
    return df.select(
        row_key(id_column).alias("row_key"),
        F.col(id_column).cast("long"),
        sanitize_text().alias("text"),
    )


def in_fold(fold: int, n_folds: int) -> Column:
    """Check whether the CRC-32 of ``doc_id`` as a string, modulo ``n_folds``, is ``fold``. Null ids are in no fold."""
    return (F.crc32(F.col("doc_id").cast("string")) % n_folds).eqNullSafe(fold)

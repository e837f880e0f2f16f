"""Print results to the console."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

COLUMN_WIDTH = 20


def show(df: DataFrame, title: str) -> None:
    """Print a title and every row, fetching one partition at a time."""
    widths = [max(len(name), COLUMN_WIDTH) for name in df.columns]
    formatted_df = df.select(
        F.array(
            *(F.coalesce(df[name].cast("string"), F.lit("NULL")) for name in df.columns)
        )
    )
    print(title, " ".join(map(str.rjust, df.columns, widths)), sep="\n")
    for (row,) in formatted_df.toLocalIterator():
        print(" ".join(map(str.rjust, row, widths)))


def preview(df: DataFrame, title: str, limit: int) -> None:
    """Print a title and up to ``limit`` rows. Spark prints a notice if more rows exist."""
    print(title)
    df.show(limit, truncate=120)

"""A persistent set of user IDs, such as the blacklist."""

from pyspark.sql import DataFrame, SparkSession

from shoptrail import files
from shoptrail.sinks.store import KeyedTable, VersionedStore
from shoptrail.sources.schemas import BLACKLIST, SCHEMAS


class UserIdStore:
    """A set of ``user_id`` values stored at a path.

    The path is either a plain Parquet file or directory, which other tools may read and append to at any time, or a
    table in a stream's store, such as ``STORE/blacklist`` or ``STORE/offenders``, which only that stream may modify.
    """

    def __init__(self, spark: SparkSession, path: str) -> None:
        self.spark = spark
        self.path = path

    def read(self) -> DataFrame:
        """Return the currently stored user IDs. Raise if the path is missing or its layout is unrecognized."""
        if table := self._store_table():
            return table.read().select("user_id")
        if not files.exists(self.spark, self.path):
            raise FileNotFoundError(self.path)
        if any(
            "=" not in name and name[0] not in "_."
            for name in files.list_folders(self.spark, self.path)
        ):
            raise ValueError(
                f"{self.path} is neither a Parquet table nor a committed table of a store"
            )
        return (
            self.spark.read.schema(SCHEMAS[BLACKLIST])
            .parquet(self.path)
            .select("user_id")
            .dropna()
        )

    def add(self, users: DataFrame) -> None:
        """Append user IDs that are not already stored. Idempotent and safe to retry after a partial failure."""
        if self._store_table():
            raise ValueError(
                f"{self.path} belongs to a stream, and takes no members from others"
            )
        if not files.exists(self.spark, self.path):
            users.select("user_id").distinct().write.parquet(self.path)
        elif not (new_users := users.select("user_id").subtract(self.read())).isEmpty():
            new_users.write.parquet(self.path, mode="append")

    def _store_table(self) -> KeyedTable | None:
        store_dir, _, name = files.qualify_path(self.spark, self.path).rpartition("/")
        store = VersionedStore(self.spark, store_dir)
        return (
            KeyedTable(store, name, "user_id string", "banned_at timestamp")
            if name in store.committed()
            else None
        )

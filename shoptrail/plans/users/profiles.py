"""Per-user activity profiles, updated incrementally from each delivery (a named batch of actions)."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shoptrail.functions.actions import is_order
from shoptrail.functions.aggregates import sum_columns
from shoptrail.plans.periods import LATEST_WEEK
from shoptrail.sinks.store import AppendTable, KeyedTable, VersionedStore
from shoptrail.sources.actions import split_deliveries, filter_valid_times
from shoptrail.sources.tables import create_single_row_df, read_actions
from shoptrail.workspace import materialize, new_scratch_path


class UserProfiles:
    """A user profile store that tracks counted sessions and applied deliveries to avoid double-counting."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self.store = VersionedStore(spark, path)
        self.applied = AppendTable(self.store, "deliveries", "delivery string")
        self.sessions = AppendTable(
            self.store, "sessions", "user_id bigint, session_id string"
        )
        self.profiles = KeyedTable(
            self.store,
            "profiles",
            "user_id bigint",
            "first_seen timestamp, last_seen timestamp, action_count bigint, order_count bigint,"
            " session_count bigint, last_place struct<second: bigint, city_id: bigint>",
        )

    def apply(self, actions: DataFrame, delivery: str) -> None:
        """Upsert profiles for the users in ``actions``, unless ``delivery`` has already been applied.

        Every field is merged with min, max or sum, so late-arriving rows cannot overwrite newer data.
        """
        if not self.applied.read().filter(F.col("delivery") == delivery).isEmpty():
            return
        session_stats = materialize(_aggregate_sessions(actions))
        with self.store.update():
            session_keys = session_stats.select("user_id", "session_id").filter(
                F.col("session_id").isNotNull()
            )
            new_sessions = self.sessions.write(
                session_keys.join(
                    self.sessions.read(), session_keys.columns, "left_anti"
                )
            )
            partial_profiles = (
                self.profiles.read(matching=session_stats.select("user_id"))
                .unionByName(
                    session_stats.withColumn("session_count", F.lit(0)),
                    allowMissingColumns=True,
                )
                .unionByName(
                    new_sessions.withColumn("session_count", F.lit(1)),
                    allowMissingColumns=True,
                )
            )
            self.profiles.write(
                partial_profiles.groupBy("user_id").agg(
                    F.min("first_seen").alias("first_seen"),
                    F.max("last_seen").alias("last_seen"),
                    *sum_columns("action_count", "order_count", "session_count"),
                    F.max("last_place").alias("last_place"),
                )
            )
            self.applied.write(
                create_single_row_df(self.store.spark, delivery=delivery)
            )

    def read(self) -> DataFrame:
        """Return the current profile of every user."""
        return (
            self.profiles.read()
            .withColumn("last_city_id", F.col("last_place.city_id"))
            .drop("last_place")
        )


def user_profile_upsert(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    delivery: str | None = None,
    split_date: str = LATEST_WEEK,
) -> DataFrame:
    """Upsert the stored user profiles from the action table.

    If ``delivery`` is set, the input is applied as one batch with that name. Otherwise it is split into two batches
    at ``split_date``.
    """
    profiles = UserProfiles(spark, output or new_scratch_path(spark, "user_profiles"))
    actions = read_actions(spark, data_dir)
    for name, batch_df in (
        {delivery: actions} if delivery else split_deliveries(actions, split_date)
    ).items():
        profiles.apply(batch_df, name)
    return profiles.read()


def _aggregate_sessions(actions: DataFrame) -> DataFrame:
    return (
        filter_valid_times(actions)
        .groupBy("user_id", "session_id")
        .agg(
            F.timestamp_seconds(F.min("second")).alias("first_seen"),
            F.timestamp_seconds(F.max("second")).alias("last_seen"),
            F.count("*").alias("action_count"),
            F.count_if(is_order()).alias("order_count"),
            F.max(
                F.when(F.col("city_id").isNotNull(), F.struct("second", "city_id"))
            ).alias("last_place"),
        )
    )

"""Encode string ids as integer surrogate keys for workloads that join on them repeatedly."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, monotonically_increasing_id

from starcast.columns import BUSINESS, USER
from starcast.operators.ranking import number_rows_by_range
from starcast.operators.skew import NO_HOT_KEYS, HotKeys
from starcast.session import run_in_parallel
from starcast.sources.scratch import materialize


@dataclass(frozen=True)
class IdEncoder:
    """A lookup table mapping each ``id`` to a unique integer ``code``, plus the number of ids."""

    table: DataFrame
    count: int

    @classmethod
    def of(cls, df: DataFrame, column: str) -> IdEncoder:
        """Assign codes to a column's distinct values, materializing them so they stay stable."""
        ids = df.select(col(column).alias("id")).distinct()
        table = materialize(ids.withColumn("code", monotonically_increasing_id()))
        return cls(table, table.count())

    @classmethod
    def in_order(cls, df: DataFrame, column: str) -> IdEncoder:
        """Like ``of``, but the codes are compact and preserve the sort order of the ids."""
        return cls.added_to(df.select(col(column).alias("id")).distinct(), "id")[1]

    @classmethod
    def added_to(cls, df: DataFrame, column: str) -> tuple[DataFrame, IdEncoder]:
        """Add an order-preserving ``code`` to a table of unique ids. Return it with the encoder."""
        df = materialize(df)
        count = df.count()
        code = col("code").cast("int" if count < 2**31 else "bigint")
        encoded_df = materialize(
            number_rows_by_range(df, [], [column], "code").withColumn("code", code)
        )
        return encoded_df, cls(
            encoded_df.select(col(column).alias("id"), "code"), count
        )

    def hot_codes(self, hot: HotKeys, column: str) -> HotKeys:
        """Translate the hot keys of ``column`` from ids to codes."""
        splits = hot.values(column)
        lookup_df = self.table.selectExpr("string(id) AS id", "string(code)")
        hot_rows = lookup_df.where(col("id").isin(*splits)).collect() if splits else []
        return HotKeys(
            {**hot.splits, column: {code: splits[id] for id, code in hot_rows}}
        )

    def encode(
        self, df: DataFrame, column: str, hot: HotKeys, how: str = "inner"
    ) -> DataFrame:
        """Replace the ids in ``column`` with their codes."""
        joined_df = hot.join(df, self.table.toDF(column, "_code"), [column], how)
        return joined_df.withColumn(column, col("_code")).drop("_code")

    def decode(
        self, df: DataFrame, column: str, hot: HotKeys = NO_HOT_KEYS
    ) -> DataFrame:
        """Replace the codes in ``column`` with the original ids."""
        joined_df = hot.join(df, self.table.toDF("_name", column), [column])
        return joined_df.withColumn(column, col("_name")).drop("_name")


@dataclass(frozen=True)
class PairEncoder:
    """User and business id encoders, for jobs that fan each rating out into many rows.

    Business codes preserve id order, so ties break the same way with ids or codes.
    """

    users: IdEncoder
    businesses: IdEncoder

    @classmethod
    def of(
        cls, ratings: DataFrame, extra_businesses: DataFrame | None = None
    ) -> PairEncoder:
        """Build encoders for the users and businesses in ``ratings``, plus ``extra_businesses``."""
        business_ids = ratings.select(BUSINESS)
        if extra_businesses is not None:
            business_ids = business_ids.union(extra_businesses.select(BUSINESS))
        user_encoder, business_encoder = run_in_parallel(
            ratings.sparkSession,
            lambda: IdEncoder.of(ratings, USER),
            lambda: IdEncoder.in_order(business_ids, BUSINESS),
        )
        return cls(user_encoder, business_encoder)

    def encode(self, df: DataFrame) -> DataFrame:
        """Encode both id columns and materialize the result. Unknown ids become null."""
        hot = HotKeys.find(df)
        encoded_df = self.businesses.encode(df, BUSINESS, hot, "left")
        return materialize(
            self.users.encode(encoded_df, USER, hot, "left").select(df.columns)
        )

    def decode(self, df: DataFrame) -> DataFrame:
        """Decode both id columns. ``df`` is read twice, so materialize expensive inputs first."""
        hot = HotKeys.find(df)
        decoded_df = self.users.decode(
            self.businesses.decode(df, BUSINESS, hot), USER, hot
        )
        return decoded_df.select(df.columns)

"""Build the model's user and business features as finite numeric columns."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, replace

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col, expr, lit

from starcast.columns import BUSINESS, USER
from starcast.functions.attributes import (
    attire_level,
    flag_attribute,
    int_attribute,
    nested_flag,
    noise_level,
    state_code,
)
from starcast.functions.numeric import (
    MAX_DOUBLE,
    finite_mean,
    safe_divide,
    clamp_to_finite,
    sql_double,
)
from starcast.operators.activity import (
    sum_metrics_by_business,
    checkin_metrics,
    photo_metrics,
    tip_metrics,
)
from starcast.operators.id_codes import PairEncoder
from starcast.operators.skew import NO_HOT_KEYS, HotKeys
from starcast.session import run_in_parallel
from starcast.sources.scratch import materialize
from starcast.sources.small_inputs import repartition_small_input
from starcast.sources.tables import SideTables

# Feature names of the standard model, in input order.
FEATURES = tuple("""
    user_review_count useful user_avg_stars business_review_count business_stars business_price
    business_kids price_rating reserve attire checkin state price_noise price_kid garage street
    validated lot valet is_open price_star review_useful star_useful lat photo_len long
    """.split())

# Additional business features that the standard model does not use.
OPTIONAL_FEATURES = tuple("""
    noise takeout delivery table_service tip_len tip_score photo_score star_review_count star_attire
    """.split())

# Keys of the nested BusinessParking attribute.
PARKING_TYPES = ("garage", "street", "validated", "lot", "valet")

# Fill values for unknown users and businesses, matching the encoders' output for an all-null
# profile. Features not listed here are imputed with their mean.
_FILL_DEFAULTS = {
    **dict.fromkeys(("useful", "business_price", "attire", "state"), 0.0),
    **dict.fromkeys(
        ("checkin", "tip_len", "tip_score", "photo_len", "photo_score"), 0.0
    ),
    **dict.fromkeys(
        ("business_kids", "reserve", "takeout", "delivery", "table_service"), 0.5
    ),
    **dict.fromkeys((*PARKING_TYPES, "is_open"), -1.0),
    "noise": 2.5,
}

# Mappings from source column names to feature names.
_USER_COLUMN_RENAMES = {
    "review_count": "user_review_count",
    "average_stars": "user_avg_stars",
}
_BUSINESS_COLUMN_RENAMES = {
    "review_count": "business_review_count",
    "stars": "business_stars",
    "latitude": "lat",
    "longitude": "long",
}
_ACTIVITY_COLUMN_RENAMES = {
    "tip_count": "tip_len",
    "photo_count": "photo_len",
    "checkin_total": "checkin",
}


def user_profile(users: DataFrame) -> DataFrame:
    """Select the user id and the three profile columns that the model uses."""
    return users.select(USER, "review_count", "useful", "average_stars")


def business_profile(businesses: DataFrame, *extra_cols: str) -> DataFrame:
    """Flatten each business and its attribute map into 19 fields, followed by ``extra_cols``."""
    return businesses.select(
        BUSINESS,
        "review_count",
        "stars",
        int_attribute("attributes", "RestaurantsPriceRange2").alias("business_price"),
        noise_level("attributes").alias("noise"),
        flag_attribute("attributes", "GoodForKids").alias("business_kids"),
        flag_attribute("attributes", "RestaurantsReservations").alias("reserve"),
        attire_level("attributes").alias("attire"),
        flag_attribute("attributes", "RestaurantsTakeOut").alias("takeout"),
        flag_attribute("attributes", "RestaurantsDelivery").alias("delivery"),
        "state",
        *(
            nested_flag("attributes", "BusinessParking", name).alias(name)
            for name in PARKING_TYPES
        ),
        coalesce("is_open", lit(-1)).alias("is_open"),
        flag_attribute("attributes", "RestaurantsTableService").alias("table_service"),
        "latitude",
        "longitude",
        *extra_cols,
    )


def imputation_means(users: DataFrame, businesses: DataFrame) -> DataFrame:
    """Return a single row of the profile column means used to impute missing values."""
    profiles = (
        users.select(*_USER_COLUMN_RENAMES)
        .withColumnsRenamed(_USER_COLUMN_RENAMES)
        .unionByName(
            businesses.select(*_BUSINESS_COLUMN_RENAMES).withColumnsRenamed(
                _BUSINESS_COLUMN_RENAMES
            ),
            allowMissingColumns=True,
        )
    )
    return profiles.select(
        *(finite_mean(name).alias(name) for name in profiles.columns)
    )


def build_raw_business_features(
    businesses: DataFrame, activity: DataFrame, how: str = "full"
) -> DataFrame:
    """Join encoded business profiles with activity totals, renaming columns to feature names."""
    profiles = business_profile(businesses).withColumn("state", state_code("state"))
    return profiles.withColumnsRenamed(_BUSINESS_COLUMN_RENAMES).join(
        activity.withColumnsRenamed(_ACTIVITY_COLUMN_RENAMES), BUSINESS, how
    )


def impute_missing_values(
    df: DataFrame, means: Mapping[str, float | None]
) -> DataFrame:
    """Cast the feature columns in ``df`` to double and fill nulls with their mean or default.

    Infinite values, which result from reading numbers that overflow a double, are treated as null.
    """
    fill_values = {**_FILL_DEFAULTS, **means}

    def build_impute_expr(name: str, dtype: str) -> str:
        value = f"double({name})"
        if dtype == "double" and name in means:
            value = f"if(abs({name}) <= {sql_double(MAX_DOUBLE)}, {name}, NULL)"
        return f"coalesce({value}, {sql_double(fill_values[name])}) AS {name}"

    exprs = (
        build_impute_expr(name, dtype) if name in fill_values else f"`{name}`"
        for name, dtype in df.dtypes
    )
    return df.selectExpr(*exprs)


def add_user_ratios(df: DataFrame) -> DataFrame:
    """Add each user's useful votes per review and per star given. Non-finite ratios become 0."""
    return df.withColumns(
        {
            "review_useful": safe_divide("useful", "user_review_count"),
            "star_useful": safe_divide(
                "useful", expr("user_avg_stars * user_review_count")
            ),
        }
    )


def add_business_interactions(df: DataFrame) -> DataFrame:
    """Add business interaction features (products and ratios), which tree models learn slowly."""
    return df.withColumns(
        {
            "price_rating": expr("business_price * tip_score"),
            "price_noise": expr("business_price * noise"),
            "price_kid": expr("business_price * business_kids"),
            "price_star": safe_divide("business_price", "business_stars"),
            "star_review_count": safe_divide("business_review_count", "business_stars"),
            "star_attire": clamp_to_finite(expr("business_stars * attire")),
        }
    )


def _column_means(
    profiles: DataFrame, renames: Mapping[str, str]
) -> dict[str, float | None]:
    means = profiles.select(
        *(finite_mean(column).alias(name) for column, name in renames.items())
    )
    return means.first().asDict()


def user_features(users: DataFrame) -> DataFrame:
    """Compute the five user features for every user with a profile."""
    profiles = user_profile(users).withColumnsRenamed(_USER_COLUMN_RENAMES)
    return add_user_ratios(
        impute_missing_values(profiles, _column_means(users, _USER_COLUMN_RENAMES))
    )


def optional_features(
    businesses: DataFrame, tips: DataFrame, photos: DataFrame
) -> DataFrame:
    """Compute the optional features for every business with a profile. Counts stay integers."""
    means = _column_means(businesses, _BUSINESS_COLUMN_RENAMES)
    activity = sum_metrics_by_business(tip_metrics(tips), photo_metrics(photos))
    imputed_df = impute_missing_values(
        build_raw_business_features(businesses, activity, "left"), means
    )
    count_cols = {
        name: col(name).cast("bigint")
        for name in ("tip_len", "tip_score", "photo_score")
    }
    return (
        add_business_interactions(imputed_df)
        .withColumns(count_cols)
        .select(BUSINESS, *OPTIONAL_FEATURES)
    )


@dataclass(frozen=True)
class FeatureTables:
    """Raw feature tables with one row per user and per business, plus the imputation means.

    All business data is denormalized into one table first, so adding features to ratings takes
    only two joins.
    """

    users: DataFrame
    businesses: DataFrame
    means: Mapping[str, float | None]

    @classmethod
    def build(
        cls, side_tables: SideTables, means: Mapping[str, float | None] | None = None
    ) -> FeatureTables:
        """Build the feature tables. Pass a saved model's ``means`` to impute as in training."""
        if means is None:
            means = (
                imputation_means(side_tables.user_profiles, side_tables.businesses)
                .first()
                .asDict()
            )
        activity = sum_metrics_by_business(
            tip_metrics(side_tables.tips),
            photo_metrics(side_tables.photos),
            checkin_metrics(side_tables.checkins),
        )
        users = user_profile(side_tables.user_profiles).withColumnsRenamed(
            _USER_COLUMN_RENAMES
        )
        return cls(
            users, build_raw_business_features(side_tables.businesses, activity), means
        )

    @classmethod
    def prepare(
        cls, side_tables: SideTables, features: Sequence[str] = FEATURES
    ) -> FeatureTables:
        """Build and materialize the tables, computing the imputation means in parallel."""
        tables, means = run_in_parallel(
            side_tables.businesses.sparkSession,
            lambda: cls.build(side_tables, means={}).materialized(features),
            lambda: imputation_means(
                side_tables.user_profiles, side_tables.businesses
            ).first(),
        )
        return replace(tables, means=means.asDict())

    def materialized(self, features: Sequence[str] = FEATURES) -> FeatureTables:
        """Materialize the business table so that text scoring and attribute parsing run only once.

        Photo captions are scored only if ``features`` includes ``photo_score``.
        """
        unused_cols = {"photo_score"}.difference(features)
        return replace(self, businesses=materialize(self.businesses.drop(*unused_cols)))

    def coded(self, encoder: PairEncoder) -> FeatureTables:
        """Return the tables with encoded ids, for joining to encoded pairs."""
        users = encoder.users.encode(self.users, USER, NO_HOT_KEYS)
        businesses = encoder.businesses.encode(self.businesses, BUSINESS, NO_HOT_KEYS)
        return replace(self, users=users, businesses=businesses)

    def attach(
        self,
        pairs: DataFrame,
        features: Sequence[str] = FEATURES,
        hot: HotKeys | None = None,
    ) -> DataFrame:
        """Add standard or optional features to every row, including rows with unknown ids.

        The narrow user table is joined first, so the final wide rows are never shuffled.
        """
        hot = hot or HotKeys.find(pairs)
        joined_df = hot.join(
            hot.join(repartition_small_input(pairs), self.users, [USER]),
            self.businesses,
            [BUSINESS],
        )
        features_df = add_business_interactions(
            add_user_ratios(impute_missing_values(joined_df, self.means))
        )
        return features_df.select(
            *pairs.columns, *(f for f in features if f not in pairs.columns)
        )


def feature_matrices(
    train: DataFrame, val: DataFrame, side_tables: SideTables
) -> tuple[DataFrame, DataFrame]:
    """Build the training and validation feature matrices, each tagged with a ``dataset`` column."""
    tables, train_hot_keys, val_hot_keys = run_in_parallel(
        train.sparkSession,
        lambda: FeatureTables.prepare(side_tables),
        lambda: HotKeys.find(train),
        lambda: HotKeys.find(val),
    )

    def build_matrix(name: str, ratings: DataFrame, hot: HotKeys) -> DataFrame:
        return tables.attach(ratings, hot=hot).select(lit(name).alias("dataset"), "*")

    return build_matrix("train", train, train_hot_keys), build_matrix(
        "val", val, val_hot_keys
    )

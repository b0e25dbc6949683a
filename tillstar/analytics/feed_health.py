"""Data quality checks on raw feeds and delivered files: profiling, duplicates, arrival latency and gaps."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillstar.functions.dates import parse_date, utc_date
from tillstar.functions.numbers import money_text, number_text
from tillstar.functions.text import lower_label, null_if_missing, strip, title_label
from tillstar.operators.cleanse import with_pushdown_barrier, normalise_nulls
from tillstar.operators.joins import lookup_join, filter_matching_rows
from tillstar.operators.packing import packed
from tillstar.operators.ranking import exact_percentiles, with_running_totals
from tillstar.operators.sieve import split_duplicate_candidates
from tillstar.plans.silver import keyed_rows, prepare_orders
from tillstar.schemas import SILVER, get_id_column
from tillstar.sources.deliveries import (
    lookup_expected_columns,
    lookup_bronze_table,
    parse_header_cells,
)
from tillstar.sources.feeds import FEEDS
from tillstar.sources.scratch import materialize, materialize_with_metrics
from tillstar.tables import Tables, union_by_name

# The cleaning function that the silver layer applies to each free-text label column.
LABEL_CLEANERS = {
    "customers": {"customer_type": title_label},
    "stores": {"title": title_label, "region": title_label},
    "products": {"title": strip, "category": title_label},
    "orders": {"status": lower_label},
}

# The parser for each typed column. All return null for unparseable values.
CELL_PARSERS = {
    "customers": {"registration_date": parse_date},
    "products": {"cost": money_text},
    "orders": {"order_date": parse_date},
    "order_items": {"qty": number_text, "price": money_text},
}


def _table_name_column(feed_name: str) -> Column:
    return F.lit(FEEDS[feed_name].name).alias("table_name")


def column_profile(raw: Tables, sketch_bits: int = 14) -> DataFrame:
    """Profile each text column: row count, missing and padded values, max length and approximate distinct count.

    Each feed is scanned once, and only counters and HyperLogLog sketches are shuffled.
    """

    def build_stats_expr(column: str) -> str:
        return f"""struct(
            '{column}' AS column_name,
            count(*) AS row_count,
            count(*) - count({column}) AS missing_cells,
            count_if({column} != {column}_stripped) AS padded_cells,
            max(length({column})) AS max_length,
            hll_sketch_estimate(hll_sketch_agg({column}, {sketch_bits})) AS distinct_estimate
        )"""

    def profile_feed(feed_name: str) -> DataFrame:
        columns = FEEDS[feed_name].columns
        normalised = normalise_nulls(raw[feed_name], columns).withColumns(
            {f"{column}_stripped": strip(column) for column in columns}
        )
        profile = normalised.selectExpr(
            f"array({', '.join(map(build_stats_expr, columns))}) AS figures"
        )
        return profile.select(_table_name_column(feed_name), F.inline("figures"))

    return union_by_name(map(profile_feed, FEEDS))


def label_variants(raw: Tables) -> DataFrame:
    """Return each distinct raw title and label in the feeds, with its cleaned value and row count."""

    def count_variants(feed_name: str, column: str) -> DataFrame:
        value_counts = (
            raw[feed_name]
            .groupBy(null_if_missing(column).alias("raw_value"))
            .agg(F.count("*").alias("row_count"))
        )
        cleaned = LABEL_CLEANERS[feed_name][column]("raw_value").alias("cleaned")
        return value_counts.where("raw_value IS NOT NULL").select(
            _table_name_column(feed_name),
            F.lit(column).alias("column_name"),
            "raw_value",
            cleaned,
            "row_count",
        )

    return union_by_name(
        count_variants(feed_name, column)
        for feed_name, columns in LABEL_CLEANERS.items()
        for column in columns
    )


def unparseable_patterns(raw: Tables) -> DataFrame:
    """Count unparseable dates and numbers by format pattern, to show what needs fixing upstream.

    In a `shape`, 9 stands for a digit and "a" for a word, so "March 5, 2024" has the shape "a 9, 9999".
    """

    def find_parse_failures(feed_name: str, column: str) -> DataFrame:
        # Aggregate first so that each distinct value is parsed only once.
        value_counts = with_pushdown_barrier(
            raw[feed_name].groupBy(null_if_missing(column).alias("cell")).count(),
            "cell",
        )
        rejected = value_counts.where(
            F.isnotnull("cell") & F.isnull(CELL_PARSERS[feed_name][column]("cell"))
        )
        return rejected.select(
            _table_name_column(feed_name),
            F.lit(column).alias("column_name"),
            "cell",
            "count",
        )

    failures = union_by_name(
        find_parse_failures(feed_name, column)
        for feed_name, columns in CELL_PARSERS.items()
        for column in columns
    )
    pattern = F.regexp_replace(
        F.regexp_replace(strip("cell"), r"\p{L}+", "a"), "[0-9]", "9"
    )
    return failures.groupBy("table_name", "column_name", pattern.alias("shape")).agg(
        F.sum("count").alias("cell_count"), F.min("cell").alias("example")
    )


def discarded_rows(raw: Tables) -> DataFrame:
    """Return rows dropped before silver: missing keys ("no_key") and duplicates ("repeat") with the retained row ID."""

    def select_missing_key_rows(feed_name: str) -> DataFrame:
        missing_key_rows = raw[feed_name].where(
            F.isnull(null_if_missing(get_id_column(FEEDS[feed_name])))
        )
        return missing_key_rows.select(
            _table_name_column(feed_name), "row_id", F.lit("no_key").alias("reason")
        )

    def select_keyed_rows(feed_name: str) -> DataFrame:
        _, *value_columns = FEEDS[feed_name].columns
        key = F.col(*SILVER[feed_name].key).alias("key")
        values = F.array(*value_columns).alias("cells")
        return keyed_rows(raw[feed_name], feed_name).select(
            _table_name_column(feed_name), key, "row_id", values
        )

    # Find the few duplicate keys by hash, so that only their rows are shuffled and compared value by value.
    _, duplicate_candidates = split_duplicate_candidates(
        union_by_name(map(select_keyed_rows, FEEDS)), ["table_name", "key"]
    )
    packed_candidates = materialize(
        duplicate_candidates.withColumn("key", packed("key"))
    )
    key_counts = packed_candidates.groupBy("table_name", "key").agg(
        F.min("row_id").alias("kept_row_id"), F.count("*").alias("copies")
    )
    duplicates = materialize(
        lookup_join(
            packed_candidates,
            key_counts.where("copies > 1"),
            ["table_name", "key"],
            "inner",
        ).drop("key")
    )

    retained = duplicates.where("row_id = kept_row_id").selectExpr(
        "table_name", "kept_row_id", "cells AS kept_cells"
    )
    compared = lookup_join(
        duplicates.where("row_id != kept_row_id"),
        retained,
        ["table_name", "kept_row_id"],
        "inner",
    )
    dropped_duplicates = compared.selectExpr(
        "table_name",
        "row_id",
        "'repeat' AS reason",
        "kept_row_id",
        "cells != kept_cells AS differs",
    )
    return dropped_duplicates.unionByName(
        union_by_name(map(select_missing_key_rows, FEEDS)), allowMissingColumns=True
    )


def unrecognised_headers(deliveries: DataFrame, max_edits: int = 2) -> DataFrame:
    """Find headers in declared files that map to no schema column, so their values are silently dropped.

    `likely_column` is the closest expected column within `max_edits` of the header, ignoring underscores.
    """
    headers = parse_header_cells(
        deliveries.where(lookup_bronze_table().isNotNull()), "file_name"
    )
    unknown_headers = headers.where(
        ~F.array_contains(lookup_expected_columns(), F.col("column_name"))
    )
    header_counts = unknown_headers.groupBy("file_name", "header", "column_name").agg(
        F.count_distinct("file_id").alias("file_count")
    )

    def score_candidate(candidate: Column) -> Column:
        edit_distance = F.levenshtein(
            F.replace(candidate, F.lit("_")), F.replace("column_name", F.lit("_"))
        )
        return F.struct(edit_distance.alias("edits"), candidate.alias("name"))

    best_matches = header_counts.withColumn(
        "nearest", F.array_min(F.transform(lookup_expected_columns(), score_candidate))
    )
    likely_column = F.when(F.col("nearest.edits") <= max_edits, F.col("nearest.name"))
    return best_matches.select(
        lookup_bronze_table().alias("table_name"),
        "header",
        "file_count",
        likely_column.alias("likely_column"),
    )


def arrival_lags(raw_orders: DataFrame, grace_days: int = 1) -> DataFrame:
    """Compute each store's sale-to-arrival latency in days: exact median, 95th percentile and maximum."""
    orders = prepare_orders(raw_orders, carry=["received_at"]).where(
        "order_date IS NOT NULL"
    )
    histogram = orders.groupBy(
        "store_id", F.datediff(utc_date("received_at"), "order_date").alias("lag")
    ).count()
    lag_stats = exact_percentiles(
        histogram,
        ["store_id"],
        "lag",
        {"median_lag": 50, "p95_lag": 95},
        F.sum(F.when(F.col("lag") > grace_days, F.col("count")).otherwise(0)).alias(
            "late_orders"
        ),
        F.max("lag").alias("max_lag"),
    )
    return lag_stats.selectExpr(
        "store_id",
        "value_count AS order_count",
        "late_orders",
        "median_lag",
        "p95_lag",
        "max_lag",
    )


def order_gaps(silver: Tables, min_expected: float = 5) -> DataFrame:
    """Find date ranges in which a store had no orders although at least `min_expected` were expected.

    A gap suggests missing exports or a closure. Expected orders are based on the store's share of chain-wide
    orders between its first and last active day, so holidays and low seasons cause no false positives. A gap of
    five expected orders occurs by chance after one in 150 of a small store's days. A gap that extends to the
    chain's latest order date is flagged as `ongoing`.
    """
    orders = filter_matching_rows(
        silver["orders"].where("order_date IS NOT NULL"), silver["stores"], "store_id"
    )
    order_counts = orders.groupBy(
        "store_id", F.unix_date("order_date").alias("day")
    ).agg(F.count("*").alias("own"))
    store_daily, metrics = materialize_with_metrics(order_counts, last_day=F.max("day"))
    chain_daily = store_daily.groupBy("day").agg(F.sum("own").alias("chain"))
    running_totals = with_running_totals(
        chain_daily, [], ["day"], through=F.col("chain")
    )
    daily_counts = lookup_join(
        store_daily, running_totals, ["day"], "inner"
    ).withColumn("before", F.col("through") - F.col("chain"))

    # Each window partition has one row per day, so its size is bounded regardless of order volume.
    store_window = Window.partitionBy("store_id")
    next_order_day = F.lead("day").over(store_window.orderBy("day"))
    chain_orders_in_gap = F.coalesce(
        F.lead("before").over(store_window.orderBy("day")), "through_total"
    ) - F.col("through")
    store_share = F.sum("own").over(store_window) / (
        F.max("through").over(store_window) - F.min("before").over(store_window)
    )
    gaps = daily_counts.select(
        "store_id",
        F.date_from_unix_date(F.col("day") + 1).alias("first_day"),
        F.date_from_unix_date(
            F.coalesce(next_order_day - 1, F.lit(metrics["last_day"]))
        ).alias("last_day"),
        next_order_day.isNull().alias("ongoing"),
        (chain_orders_in_gap * store_share).alias("expected_orders"),
    )
    return gaps.where(
        (F.col("expected_orders") >= min_expected)
        & (F.col("first_day") <= F.col("last_day"))
    )

"""Monitor data quality of the order-line feed in daily arrival windows."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tillstar.functions.dates import utc_date
from tillstar.functions.numbers import number_text
from tillstar.functions.text import match_key
from tillstar.operators.cleanse import with_money, normalise_nulls, with_quantity
from tillstar.operators.joins import salted_join
from tillstar.schemas import BRONZE
from tillstar.sources.scratch import materialize_with_metrics
from tillstar.streaming.job import StreamJob
from tillstar.tables import Table

MAX_BROADCAST_BYTES = 64 << 20
_NUM_SALT_BUCKETS = 32

_VIOLATION_CONDITIONS = {
    "keyless_rows": "item IS NULL",
    "orderless_rows": "order_no IS NULL",
    "bad_quantities": "quantity_text IS NULL OR quantity_overflow",
    "bad_prices": "unit_price IS NULL",
    "unmatched_titles": "listed IS NULL",
}

DAILY_QUALITY = Table(
    "daily_quality",
    {
        "received_date": "date",
        "row_count": "bigint",
        **dict.fromkeys(_VIOLATION_CONDITIONS, "bigint"),
    },
    key=("received_date",),
)


class FeedQualityStream(StreamJob):
    """Counts violations per UTC arrival date. State is only one row of counters per day, so it is never evicted."""

    tables = (DAILY_QUALITY,)
    output_mode = "update"

    def start(
        self, lines: DataFrame, products: DataFrame, interval: str | None = None
    ) -> StreamingQuery:
        """Start the query. Each line's title is validated once, on arrival, against the silver `products` table."""
        normalised = normalise_nulls(lines, BRONZE["order_items"].columns)
        typed = with_money(
            with_quantity(normalised, "quantity", "qty"), "unit_price", "price"
        ).withColumns(
            {"quantity_text": number_text("qty"), "match_key": match_key("product")}
        )
        by_date = _flag_known_products(typed, products).groupBy(
            utc_date("received_at").alias("received_date")
        )
        violation_counts = [
            F.count_if(F.expr(rule)).alias(name)
            for name, rule in _VIOLATION_CONDITIONS.items()
        ]
        counts = by_date.agg(F.count("*").alias("row_count"), *violation_counts)
        return self._run(
            counts,
            lambda draft, batch: draft.upsert(DAILY_QUALITY.name, batch),
            interval,
        )

    def daily_quality(self) -> DataFrame:
        return self.store.current()[DAILY_QUALITY.name]


def _flag_known_products(lines: DataFrame, products: DataFrame) -> DataFrame:
    keys = products.select(
        match_key("title").alias("match_key"), F.lit(True).alias("listed")
    ).distinct()
    lookup, metrics = materialize_with_metrics(
        keys, size=F.expr("coalesce(sum(octet_length(match_key) + 32), 0)")
    )
    if metrics["size"] <= MAX_BROADCAST_BYTES:
        return lines.join(F.broadcast(lookup), "match_key", "left")
    return salted_join(
        lines, lookup, ["match_key"], spread_by="row_id", salts=_NUM_SALT_BUCKETS
    )

"""Entry points that run each streaming job until all available input is processed.

When rerun with the same `output`, a job resumes from its checkpoint and reads only new files.
"""

from pyspark.sql import DataFrame, SparkSession

from tillstar.queries._layers import plan_silver
from tillstar.sources.deliveries import DELIVERIES
from tillstar.sources.feeds import read_feeds, stream_feed, stream_table
from tillstar.sources.scratch import create_scratch_folder
from tillstar.streaming.customer_activity import CustomerActivityStream
from tillstar.streaming.export_ingest import ExportIngest
from tillstar.streaming.feed_quality import FeedQualityStream
from tillstar.streaming.leaderboard import LeaderboardStream
from tillstar.streaming.orphan_lines import OrphanLineStream
from tillstar.streaming.sales_fact import SalesFactStream


def stream_export_ingest(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Append each delivered file to the bronze tables exactly once and return the load log."""
    job = ExportIngest(spark, output or create_scratch_folder(spark, "export-ingest"))
    job.start(stream_table(spark, data_dir, DELIVERIES)).awaitTermination()
    return job.load_log()


def stream_fact_sales(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Upsert into the sales fact table from streams of orders and order lines, either of which may arrive first."""
    feeds = read_feeds(spark, data_dir)
    job = SalesFactStream(spark, output or create_scratch_folder(spark, "sales-fact"))
    orders = stream_feed(spark, data_dir, "orders")
    lines = stream_feed(spark, data_dir, "order_items")
    job.start(
        orders, lines, {name: feeds[name] for name in ("customers", "products")}
    ).awaitTermination()
    return job.fact_sales()


def stream_top_products_by_region(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Publish the products in each region's top five ranks after every micro-batch of order lines."""
    job = LeaderboardStream(
        spark, output or create_scratch_folder(spark, "leaderboard")
    )
    job.start(
        stream_feed(spark, data_dir, "order_items"), plan_silver(spark, data_dir)
    ).awaitTermination()
    return job.leaderboard()


def stream_customer_activity(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Update each customer's order count, activity span and retention flag as orders arrive."""
    job = CustomerActivityStream(
        spark, output or create_scratch_folder(spark, "customer-activity")
    )
    job.start(
        stream_feed(spark, data_dir, "orders"), read_feeds(spark, data_dir)["customers"]
    ).awaitTermination()
    return job.activity()


def stream_feed_quality(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Count missing keys, unparseable numbers and unmatched product titles in the order line feed by arrival date."""
    job = FeedQualityStream(
        spark, output or create_scratch_folder(spark, "feed-quality")
    )
    products = plan_silver(spark, data_dir)["products"]
    job.start(stream_feed(spark, data_dir, "order_items"), products).awaitTermination()
    return job.daily_quality()


def stream_orphan_lines(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Maintain an alert for each order line whose parent order has not arrived within one day."""
    job = OrphanLineStream(
        spark, output or create_scratch_folder(spark, "orphan-lines")
    )
    job.start(
        stream_feed(spark, data_dir, "orders"),
        stream_feed(spark, data_dir, "order_items"),
    ).awaitTermination()
    return job.alerts()

"""Removes boilerplate lines that appear on a large fraction of a site's pages, using only Spark built-in functions."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillstar.llm.jobs import stored_result
from tillstar.operators.joins import lookup_join
from tillstar.session import get_shuffle_partitions
from tillstar.sources.scratch import materialize, materialize_with_metrics

_TRIM_CHARS = " \t\r\v\f"


def extract_host(url: Column | str) -> Column:
    """Return the lowercase host of a URL without a leading `www.`, or null if it has no host."""
    host = F.regexp_extract(
        url,
        r"^(?i)(?:[a-z][a-z0-9+.-]*:)?//(?:[^/?#]*@)?(?:www\.)?(\[[^\]]*\]|[^/?#:]*)",
        1,
    )
    return F.nullif(F.lower(host), F.lit(""))


def drop_boilerplate(
    docs: DataFrame,
    host: Column | str = "source",
    max_ratio: float = 0.05,
    min_pages: int = 5,
    text_column: str = "text",
    count_column: str | None = None,
) -> DataFrame:
    """Remove lines from `docs` that appear on more than `max_ratio` of their host's pages.

    A line must also appear on at least `min_pages` pages, otherwise small hosts would lose all their content. Lines
    are split on line feeds and compared by 64-bit hash after trimming whitespace. The remaining lines keep their
    order and exact bytes. If set, `count_column` receives the number of lines removed.

    Exact duplicates within a host, including duplicate rows, count as one page, so a duplicated article is not
    mistaken for boilerplate. Blank lines and lines exactly at `max_ratio` are kept. Rows with a null host are grouped
    as one additional host. Null texts stay null and do not count as pages; empty texts do count. Texts are never
    truncated. No rows are dropped, even if their text ends up empty, and all other columns pass through regardless
    of name.
    """
    host = F.col(host) if isinstance(host, str) else host
    text = F.col(text_column).cast("string")
    site_key = F.xxhash64(host.isNull(), host.cast("string"))
    page_key = F.unhex(F.md5(F.concat(F.hex(site_key), F.lit(":"), text)))
    rows_df = docs.select(
        F.struct("*").alias("row"), site_key.alias("site"), page_key.alias("page")
    )
    text = F.col("row")[text_column].cast("string")

    positions_df = _find_boilerplate_positions(
        rows_df.select("site", "page", text.alias("text")), max_ratio, min_pages
    )
    joined_df = _salted_join_marks(rows_df, positions_df).withColumn(
        "lines", F.when(F.isnotnull("places"), F.split(text, "\n"))
    )
    content_positions = F.array_except(
        F.sequence(F.lit(0), F.size("lines") - 1), "places"
    )
    cleaned_text = F.array_join(
        F.transform(content_positions, lambda pos: F.col("lines")[pos]), "\n"
    )
    row = F.col("row").withField(
        f"`{text_column}`", F.when(F.isnull("places"), text).otherwise(cleaned_text)
    )
    if count_column:
        row = row.withField(
            f"`{count_column}`", F.coalesce(F.array_size("places"), F.lit(0))
        )
    return joined_df.select(row.alias("row")).select("row.*")


def _salted_join_marks(rows_df: DataFrame, positions_df: DataFrame) -> DataFrame:
    """Left-join rows to their page's boilerplate positions, salting the key to spread duplicates over `salts` tasks.

    Duplicates compress so well that partition size in bytes would not reveal the skew. The salt is derived from the
    input partition ID, so it distributes even identical rows and null texts, and is stable across task retries.
    """
    # Safe to broadcast: a page with multiple salts exceeds one task's share of rows, so there are fewer than tasks.
    skewed_pages_df = F.broadcast(
        positions_df.where("salts > 1").select("page", "salts")
    )
    salt = F.expr(
        "IF(page IS NULL, spark_partition_id(), spark_partition_id() % coalesce(salts, 1))"
    )
    salted_df = rows_df.join(skewed_pages_df, "page", "left").select(
        "row", "page", salt.alias("salt")
    )
    replicated_df = positions_df.selectExpr(
        "page", "places", "explode(sequence(0, salts - 1)) AS salt"
    )
    # Most pages may have boilerplate, so never broadcast the positions. A shuffle hash join avoids sorting the texts.
    return salted_df.join(replicated_df.hint("shuffle_hash"), ["page", "salt"], "left")


@stored_result
def _find_boilerplate_positions(
    texts: DataFrame, max_ratio: float, min_pages: int
) -> DataFrame:
    """Return the boilerplate line positions (`places`) and salt count (`salts`) for each distinct `page`.

    Pages without boilerplate are omitted. No text is shuffled.
    """

    def hash_line(line: Column) -> Column:
        return F.xxhash64(F.btrim(line, F.lit(_TRIM_CHARS)))

    hashed_df = texts.dropna(subset="text").withColumn(
        "lines", F.transform(F.split("text", "\n"), hash_line)
    )
    pages_df = hashed_df.groupBy("page", "site").agg(
        F.first("lines").alias("lines"), F.count("*").alias("copies")
    )
    pages_df, metrics = materialize_with_metrics(pages_df, copies=F.sum("copies"))
    site_totals_df = pages_df.groupBy("site").agg(F.count("*").alias("total"))
    page_lines_df = pages_df.select(
        "site", F.explode(F.array_distinct("lines")).alias("line")
    )
    line_counts_df = (
        page_lines_df.where(F.col("line") != hash_line(F.lit("")))
        .groupBy("site", "line")
        .count()
    )
    frequency_df = lookup_join(
        line_counts_df.where(F.col("count") >= min_pages),
        site_totals_df,
        ["site"],
        "inner",
    )
    boilerplate_df = materialize(
        frequency_df.where(F.col("count") / F.col("total") > max_ratio).select(
            "site", "line"
        )
    )

    num_salts = F.ceil(
        F.col("copies")
        / (metrics["copies"] or 1)
        * get_shuffle_partitions(texts.sparkSession)
    ).cast("int")
    lines_df = pages_df.select(
        "site",
        "page",
        num_salts.alias("salts"),
        F.posexplode("lines").alias("place", "line"),
    )
    matched_df = lines_df.join(boilerplate_df, ["site", "line"], "left_semi")
    return matched_df.groupBy("page", "salts").agg(
        F.collect_list("place").alias("places")
    )

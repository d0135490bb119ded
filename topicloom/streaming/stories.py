"""Tag stories and count topic mentions from a scrape stream, handling late and duplicate data."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from topicloom.jobs.upserts import StoryTagTable
from topicloom.operators.lookup import LookupTable
from topicloom.operators.tagging import join_known_words
from topicloom.runtime import cached
from topicloom.sources import files
from topicloom.sources.versions import VersionStore

_SCRAPE_KEY = ["story_id", "scraped_at"]
_TOTALS_SCHEMA = "day date, component int, mentions bigint, n_scrapes bigint"


def tag_arriving_stories(
    scrapes: DataFrame, table: StoryTagTable, checkpoint: str
) -> list[DataStreamWriter]:
    """Upsert each batch's tags into a stored table, which is the job's only state."""
    writer = scrapes.writeStream.foreachBatch(lambda batch_df, _: table.load(batch_df))
    return [writer.option("checkpointLocation", checkpoint)]


def count_mentions(
    scrapes: DataFrame, lexicon: LookupTable, output: str
) -> list[DataStreamWriter]:
    """Maintain each topic's daily ``mentions`` and ``n_scrapes`` in a stored table.

    Duplicates can arrive arbitrarily late, so every scrape key is stored, partitioned by day, and
    a batch reads only the partitions it touches. No state is kept in memory between batches. A
    batch sees only the keys and totals of earlier batches, so retries are not double-counted.
    """
    spark = scrapes.sparkSession
    totals_store = _mention_totals_store(spark, output)
    keys_path = f"{output}/scrapes"
    files.make_dirs(spark, keys_path)

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        dated_df = batch_df.withColumns(
            {"batch": F.lit(batch_id).cast("long"), "day": _scrape_day()}
        )
        with cached(dated_df.dropDuplicates(_SCRAPE_KEY)) as deduped_df:
            seen_keys_df = _read_stored_keys(deduped_df, keys_path).filter(
                F.col("batch") < batch_id
            )
            # Cache the duplicate keys because both writes need them. They share the batch's
            # partitioning and sort order, so a sort-merge anti join removes them without a shuffle.
            with cached(
                deduped_df.select(*_SCRAPE_KEY).join(seen_keys_df, _SCRAPE_KEY, "semi")
            ) as duplicates_df:
                write_totals_and_keys(
                    deduped_df.join(duplicates_df.hint("merge"), _SCRAPE_KEY, "anti"),
                    batch_id,
                )

    def write_totals_and_keys(new_scrapes_df: DataFrame, batch_id: int) -> None:
        previous_version = totals_store.get(batch_id - 1)
        previous_df = (
            spark.read.schema(_TOTALS_SCHEMA).parquet(previous_version.path)
            if previous_version
            else None
        )
        totals_store.publish(
            aggregate_daily_mentions(
                new_scrapes_df, lexicon, previous_df
            ).write.parquet,
            batch_id,
        )
        new_keys_df = new_scrapes_df.drop("text").hint("rebalance", "day")
        new_keys_df.write.parquet(keys_path, mode="append", partitionBy="day")

    writer = scrapes.select(*_SCRAPE_KEY, "text").writeStream.foreachBatch(
        process_batch
    )
    return [writer.option("checkpointLocation", f"{output}/checkpoint")]


def read_mention_counts(spark: SparkSession, output: str) -> DataFrame:
    """Read the latest totals published by ``count_mentions``."""
    return spark.read.parquet(_mention_totals_store(spark, output).current_path())


def aggregate_daily_mentions(
    scrapes: DataFrame, lexicon: LookupTable, previous_df: DataFrame | None = None
) -> DataFrame:
    """Count token mentions, and the scrapes containing them, per ``day`` and ``component``.

    ``scrapes`` must be deduplicated. Totals for other scrapes, given as ``previous_df``, are added
    in the same aggregation.
    """
    known_words_df = join_known_words(scrapes, lexicon, _SCRAPE_KEY)
    per_scrape_df = known_words_df.groupBy(*_SCRAPE_KEY, "component").agg(
        F.sum("count").alias("mentions")
    )
    counts_df = per_scrape_df.select(
        _scrape_day().alias("day"), "component", "mentions", F.lit(1).alias("n_scrapes")
    )
    if previous_df is not None:
        counts_df = counts_df.unionByName(previous_df)
    return counts_df.groupBy("day", "component").agg(
        F.sum("mentions").alias("mentions"), F.sum("n_scrapes").alias("n_scrapes")
    )


def _read_stored_keys(scrapes: DataFrame, keys_path: str) -> DataFrame:
    """Read the stored keys for the days in ``scrapes``. No other partition is listed or scanned."""
    spark = scrapes.sparkSession
    partitions = set(files.list_names(spark, keys_path))
    if partitions:
        partitions &= {
            f"day={row.day}" for row in scrapes.select("day").distinct().collect()
        }
    reader = spark.read.schema(scrapes.drop("text").schema).option(
        "basePath", keys_path
    )
    return reader.parquet(
        *(f"{keys_path}/{partition}" for partition in sorted(partitions))
    )


def _scrape_day() -> Column:
    return F.col("scraped_at").cast("date")


def _mention_totals_store(spark: SparkSession, output: str) -> VersionStore:
    return VersionStore(spark, f"{output}/totals", "batch")

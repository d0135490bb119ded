"""Word topic and story tag tables, maintained incrementally by batch upserts."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from topicloom.mixture import Mixture
from topicloom.operators.scoring import score_with_model
from topicloom.operators.tagging import SoftLexicon, tag_latest_versions
from topicloom.sources.upsert_table import UpsertTable


class WordTopicTable:
    """Each word's topic, from its latest export by ``exported_at``, then highest ``point_id``."""

    def __init__(self, spark: SparkSession, root: str, model: Mixture) -> None:
        self._table = UpsertTable(spark, root, "word", ["exported_at", "point_id"])
        self._model = model

    def load(self, points: DataFrame) -> None:
        """Score and upsert a batch of map points, without rescoring existing rows."""
        word_points = points.filter(F.col("word") != "")
        exports = word_points.select("word", "point_id", "exported_at", "features")
        assignments = score_with_model(exports, self._model, "component", "log_density")
        self._table.merge(assignments.drop("features"))

    def read(self) -> DataFrame:
        """Return each word's ``point_id``, ``exported_at``, ``component`` and ``log_density``."""
        return self._table.read()


class StoryTagTable:
    """Each story's tags, from its latest version by ``scraped_at``."""

    def __init__(self, spark: SparkSession, root: str, lexicon: SoftLexicon) -> None:
        self._table = UpsertTable(spark, root, "story_id", ["scraped_at"])
        self._lexicon = lexicon

    def load(self, scrapes: DataFrame) -> None:
        """Tag only the stories in this batch, then insert, update or delete their tags."""
        self._table.merge(tag_latest_versions(scrapes, self._lexicon))

    def read(self) -> DataFrame:
        """Return ``rank``, ``component``, ``score`` and ``scraped_at`` for each story and tag."""
        return self._table.read().select("story_id", F.inline("tags"), "scraped_at")


def main_topic_changes(before: DataFrame, after: DataFrame) -> DataFrame:
    """Compare each story's main topic in two ``StoryTagTable`` snapshots, adding an ``outcome``."""
    old = F.col("old_component")
    new = F.col("new_component")
    before, after = (
        tags.filter(F.col("rank") == 1).select(
            "story_id", F.col("component").alias(name)
        )
        for tags, name in [(before, "old_component"), (after, "new_component")]
    )
    outcome = (
        F.when(old.isNull(), "inserted")
        .when(new.isNull(), "deleted")
        .when(old != new, "changed")
        .otherwise("same")
    )
    return before.join(after, "story_id", "full").withColumn("outcome", outcome)


def split_into_ordered_batches(
    df: DataFrame, order_col: str, n_batches: int
) -> list[DataFrame]:
    """Split ``df`` into ``n_batches`` roughly equal batches by ascending ``order_col``."""
    quantiles = [i / n_batches for i in range(1, n_batches)]
    boundaries = df.agg(F.percentile_approx(order_col, quantiles, 100)).first()[0] or []
    batches = []
    for boundary in boundaries:
        batches.append(df.filter(F.col(order_col) <= boundary))
        df = df.filter(F.col(order_col) > boundary)
    return [*batches, df]

"""Queries that tag stories with topics and report on the results."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from topicloom.jobs.preparation import learn_word_vectors
from topicloom.jobs.story_topics import story_topics, tag_with_saved_model
from topicloom.jobs.upserts import StoryTagTable, main_topic_changes
from topicloom.operators import story_reports, tagging, topic_quality
from topicloom.operators.word2vec import MIN_OCCURRENCES
from topicloom.runtime import new_output_path, write_table
from topicloom.sources import tables
from topicloom.sources.model_files import write_model
from topicloom.sources.tables import (
    EMBEDDING_MODEL,
    EMBEDDING_WIDTH,
    MAP_MODEL,
    NUM_TOPICS,
)


def build_map_lexicon(spark: SparkSession, data_dir: str) -> tagging.SoftLexicon:
    """Build a lexicon of each map word's topic posteriors under the current map model."""
    model = tables.load_saved_model(spark, data_dir, MAP_MODEL)
    return tagging.build_soft_lexicon(
        tables.load_latest_positions(spark, data_dir), model
    )


def _read_latest_stories(
    spark: SparkSession, data_dir: str, *columns: str
) -> DataFrame:
    return tagging.get_latest_stories(tables.read(spark, data_dir, "stories"), *columns)


def _compute_story_scores(
    spark: SparkSession, data_dir: str, *columns: str
) -> DataFrame:
    stories = _read_latest_stories(spark, data_dir, *columns)
    return tagging.score_stories(
        stories, build_map_lexicon(spark, data_dir), ["story_id", *columns]
    )


def story_topics_job(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Train word vectors on the stories, cluster them, and tag each story with three topics."""
    output = output or new_output_path(spark, "story-topics")
    scrapes = tables.read(spark, data_dir, "stories")
    return story_topics(scrapes, output, NUM_TOPICS, EMBEDDING_WIDTH)


def story_map_topics_job(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Train word vectors, cluster their t-SNE projection, and tag each story with three topics."""
    output = output or new_output_path(spark, "story-map-topics")
    scrapes = tables.read(spark, data_dir, "stories")
    return story_topics(scrapes, output, NUM_TOPICS, EMBEDDING_WIDTH, on_map=True)


def train_word_vectors(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Train word vectors on the stories and write them as text lines."""
    output = output or new_output_path(spark, "word-vectors")
    scrapes = tables.read(spark, data_dir, "stories")
    return learn_word_vectors(scrapes, output, EMBEDDING_WIDTH)


def story_vocabulary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count word occurrences in the stories and flag words that meet the Word2Vec minimum count."""
    word_counts = story_reports.build_vocabulary(_read_latest_stories(spark, data_dir))
    return word_counts.withColumn("kept", F.col("occurrences") >= MIN_OCCURRENCES)


def tag_stories(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Tag each story with its top three map topics and write the tags."""
    output = output or new_output_path(spark, "story-tags")
    tags = tagging.tag_documents(
        _read_latest_stories(spark, data_dir), build_map_lexicon(spark, data_dir)
    )
    return write_table(tags, output)


def tag_new_stories_job(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Tag stories using a model file and the layout files, and report any that cannot be tagged."""
    output = output or new_output_path(spark, "new-story-tags")
    write_model(
        spark, tables.load_saved_model(spark, data_dir, MAP_MODEL), f"{output}/model"
    )
    layout_path = tables.export_as_text_files(spark, data_dir, "layout_lines")
    scrapes = tables.read(spark, data_dir, "stories")
    return tag_with_saved_model(scrapes, layout_path, f"{output}/model", output)


def tag_holdout_accuracy(
    spark: SparkSession, data_dir: str, split: str = "2025-03-01"
) -> DataFrame:
    """Map topics to categories on stories published before ``split``, and evaluate on the rest."""
    keys = ["story_id", "category", "published_at"]
    labelled_stories = _read_latest_stories(spark, data_dir, *keys[1:]).dropna(
        subset=keys
    )
    lexicon = build_map_lexicon(spark, data_dir)
    is_train = F.col("published_at") < F.lit(split).cast("timestamp_ntz")
    scores = tagging.score_stories(labelled_stories, lexicon, keys)
    return topic_quality.holdout_accuracy(scores, is_train, lexicon.model)


def tag_stories_by_votes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tag each story with every embedding topic covering at least 10% of its known tokens."""
    model = tables.load_saved_model(spark, data_dir, EMBEDDING_MODEL)
    lexicon = tagging.build_hard_lexicon(
        tables.load_latest_embeddings(spark, data_dir), model
    )
    return tagging.tag_by_votes(_read_latest_stories(spark, data_dir), lexicon)


def tag_evidence_words(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the five words that contribute most to each story's main topic."""
    return tagging.find_evidence_words(
        _read_latest_stories(spark, data_dir), build_map_lexicon(spark, data_dir)
    )


def vocabulary_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the map's token coverage and the number of untaggable stories per site."""
    stories = _read_latest_stories(spark, data_dir, "site")
    return story_reports.coverage_by_site(stories, tables.map_points(spark, data_dir))


def story_tags_upsert(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    split: str = "2025-03-01",
) -> DataFrame:
    """Load tags for scrapes before ``split``, upsert the rest, and report main topic changes."""
    output = output or new_output_path(spark, "story-tag-table")
    scrapes = tables.read(spark, data_dir, "stories")
    is_before_split = F.col("scraped_at") < F.lit(split).cast("timestamp_ntz")
    table = StoryTagTable(spark, output, build_map_lexicon(spark, data_dir))
    table.load(scrapes.filter(is_before_split))
    previous_tags = table.read()
    table.load(scrapes.filter(~is_before_split))
    return main_topic_changes(previous_tags, table.read())


def topic_keywords(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each map topic's top ten words by posterior-weighted frequency in the stories."""
    model = tables.load_saved_model(spark, data_dir, MAP_MODEL)
    words = tables.load_latest_positions(spark, data_dir)
    return story_reports.topic_keywords(
        _read_latest_stories(spark, data_dir), words, model
    )


def topic_coherence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each map topic by the co-occurrence of its top ten words by document frequency."""
    model = tables.load_saved_model(spark, data_dir, MAP_MODEL)
    words = tables.load_latest_positions(spark, data_dir)
    return topic_quality.compute_coherence(
        _read_latest_stories(spark, data_dir), words, model
    )


def topic_top_stories(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten highest-scoring stories for each topic."""
    top_stories = story_reports.top_stories(
        _compute_story_scores(spark, data_dir, "site")
    )
    return top_stories.select("component", "rank", "story_id", "site", "score")


def topic_trends(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each topic's weekly share of the stories and its week-over-week change."""
    return story_reports.weekly_trends(
        _compute_story_scores(spark, data_dir, "published_at")
    )


def topic_cooccurrence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute co-occurrence counts and lift for pairs of topics tagged on the same story."""
    return story_reports.topic_cooccurrence(_compute_story_scores(spark, data_dir))


def site_topic_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each site's topic distribution and its difference from the overall distribution."""
    return story_reports.site_profiles(_compute_story_scores(spark, data_dir, "site"))


def related_stories(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the five most similar stories to each story by topic distribution."""
    return story_reports.related_stories(_compute_story_scores(spark, data_dir))

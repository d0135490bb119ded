"""Assign words to topics from a stream of vector lines."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from topicloom.mixture import Mixture
from topicloom.operators.scoring import score_with_model
from topicloom.sources.vector_text import validate_lines


def score_lines(
    lines: DataFrame, model: Mixture, output: str
) -> list[DataStreamWriter]:
    """Score each line and append it to ``<output>/lines``, reading and parsing it only once.

    Valid lines go to ``status=good/component=<topic>`` and invalid ones to ``status=quarantine``
    with their ``reason``. The query is stateless. The file sink logs each committed batch's files,
    so readers of the whole directory see every line exactly once, even after retries.
    """
    is_valid = F.col("reason").isNull()
    # Score invalid lines as zero vectors so that all rows share one code path.
    features = F.when(is_valid, F.col("features")).otherwise(
        F.array_repeat(F.lit(0.0), model.width)
    )
    validated_df = validate_lines(lines, model.width).withColumn("features", features)
    scored_df = score_with_model(validated_df, model, "component", "density").drop(
        "features"
    )
    output_df = scored_df.withColumns(
        {
            "line": F.when(~is_valid, F.col("line")),
            "component": F.when(is_valid, F.col("component")),
            "density": F.when(is_valid, F.col("density")),
            "status": F.when(is_valid, "good").otherwise("quarantine"),
        }
    )
    writer = output_df.hint("rebalance", "component").writeStream.partitionBy(
        "status", "component"
    )
    sink_options = {
        "path": f"{output}/lines",
        "checkpointLocation": f"{output}/checkpoint",
    }
    return [writer.format("parquet").options(**sink_options)]

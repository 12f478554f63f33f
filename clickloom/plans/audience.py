"""Users that app channels have in common, estimated from one small sketch for each channel."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clickloom.operators.distribution import checkpointed
from clickloom.operators.joins import bounded_broadcast
from clickloom.sources.tables import read_table
from clickloom.streaming.pagelog import field_is_string, field_text

#: Base-2 logarithm of the hashes that a sketch keeps; its estimates are off by about 0.8%.
SKETCH_BITS = 14


def channel_sketches(messages: DataFrame) -> DataFrame:
    """One sketch of its distinct users for each channel.  Sketches of several periods can be merged."""
    v = F.col("v")
    texts = messages.select(F.expr("try_parse_json(value)").alias("v")) \
        .where(F.schema_of_variant(v).startswith("OBJECT") & field_is_string(v, "channel_id") & field_is_string(v, "uid")) \
        .select(field_text(v, "channel_id").alias("channel"), field_text(v, "uid").alias("uid"))
    return texts.where("channel <> '' and uid <> ''").groupBy("channel").agg(
        F.theta_sketch_agg("uid", SKETCH_BITS).alias("users"))


def channel_audience_overlap(messages: DataFrame) -> DataFrame:
    """Estimated users of each pair of channels and of both; the only rows that are paired are the sketches."""
    sketches = checkpointed(channel_sketches(messages))
    a, b = sketches.alias("a"), bounded_broadcast(sketches).alias("b")
    count = F.theta_sketch_estimate
    return a.join(b, F.col("a.channel") < F.col("b.channel")).select(
        F.col("a.channel").alias("channel_a"), F.col("b.channel").alias("channel_b"),
        count("a.users").alias("users_a"), count("b.users").alias("users_b"),
        count(F.theta_intersection("a.users", "b.users")).alias("common_users"))


def channel_audience_overlap_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return channel_audience_overlap(read_table(spark, data_dir, "page_log_messages"))

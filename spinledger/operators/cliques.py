"""Count each member's distinct co-members without exploding large groups into pairs."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_xor,
    ceil,
    col,
    concat_ws,
    count,
    explode,
    lit,
    md5,
    pmod,
    size,
    to_json,
    xxhash64,
)

from spinledger.operators.joins import skew_join
from spinledger.session import get_shuffle_partitions
from spinledger.sources.scratch import checkpoint

# Only groups up to this size are exploded into member pairs, which bounds the fan-out.
MAX_SMALL_GROUP_SIZE = 16

# Large groups with many circles are salted into join buckets of about this many circles.
CIRCLES_PER_PART = 256


def neighbour_counts(groups: DataFrame) -> DataFrame:
    """Count the distinct ``neighbours`` of each ``member`` in the materialized ``members`` arrays.

    Members of exactly the same large groups form an equivalence class, called a *circle*. The size
    of the union of those groups is computed once per circle by summing circle sizes. Neighbours
    found only in small groups are then added pairwise. The count is exact for any size threshold.
    """
    memberships = groups.filter(size("members") > MAX_SMALL_GROUP_SIZE).select(
        md5(to_json("members")).alias("group"), "members"
    )
    memberships = memberships.select("group", explode("members").alias("member"))
    digest = concat_ws(
        ":", *[bit_xor(xxhash64(lit(seed), "group")) for seed in range(2)]
    )
    circles = checkpoint(memberships.groupBy("member").agg(digest.alias("circle")))
    adjacency = checkpoint(
        touching_circles(skew_join(memberships, circles, ["member"]))
    )
    degrees = adjacency.groupBy("circle").agg(
        (F.sum("other_size") - 1).alias("neighbours")
    )
    large_group_counts = skew_join(circles, degrees, ["circle"]).select(
        "member", "neighbours"
    )

    small_group_pairs = (
        groups.filter(size("members") <= MAX_SMALL_GROUP_SIZE)
        .withColumn("member", explode("members"))
        .select("member", explode("members").alias("other"))
        .distinct()
    )
    with_circles = skew_join(small_group_pairs, circles, ["member"])
    with_circles = skew_join(
        with_circles, circles.toDF("other", "other_circle"), ["other"]
    )
    uncounted = skew_join(
        with_circles, adjacency, ["circle", "other_circle"], "left_anti"
    )
    is_neighbour = (col("member") != col("other")).cast("long")
    return (
        large_group_counts.union(uncounted.select("member", is_neighbour))
        .groupBy("member")
        .agg(F.sum("neighbours").alias("neighbours"))
    )


def touching_circles(seats: DataFrame) -> DataFrame:
    """Pair each ``circle`` with every ``other_circle`` that shares a group, and its ``other_size``."""
    circles = checkpoint(seats.groupBy("group", "circle").agg(count("*").alias("size")))
    salt_counts = circles.groupBy("group").agg(
        ceil(count("*") / CIRCLES_PER_PART).alias("parts")
    )
    circles = skew_join(circles, salt_counts, ["group"])
    salted = circles.select(
        "group", pmod(xxhash64("circle"), "parts").alias("part"), "circle"
    )
    replicated = circles.selectExpr(
        "group",
        "explode(sequence(0, parts - 1)) AS part",
        "circle AS other_circle",
        "size AS other_size",
    )
    # The join output is far larger than its input, so partitions must not be sized by input bytes.
    num_partitions = get_shuffle_partitions(seats.sparkSession)
    keys = ["group", "part"]
    return (
        salted.repartition(num_partitions, *keys)
        .join(replicated, keys)
        .drop(*keys)
        .distinct()
    )

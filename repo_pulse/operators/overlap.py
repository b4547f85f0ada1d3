"""Exact set overlap using prefix filtering.

A self-join on members would pair up all sets that contain a very frequent member, even when they
have no other member in common. With members ordered globally by ascending frequency, two sets
that share at least two members also share one that is not last in either set (Chaudhuri, Ganti
and Kaushik, ICDE 2006). Each set's most frequent member is therefore excluded from the join and
looked up afterwards for the candidate pairs only. Nothing is capped or sampled.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count, expr, lit, struct

from repo_pulse.operators.frames import join_totals
from repo_pulse.sources.storage import materialize, resolve_work_folder

# Members that appear in more sets than this are salted across several join keys.
SETS_PER_BLOCK = 256


def find_overlapping_sets(
    memberships: DataFrame, sets_per_block: int = SETS_PER_BLOCK
) -> DataFrame:
    """Find the pairs of sets that share at least two members.

    ``memberships`` has distinct, non-null rows of ``set_id`` and ``member``. Returns ``set_a``,
    ``set_b``, ``shared``, ``size_a`` and ``size_b``, where ``set_a < set_b``.
    """
    work_dir = resolve_work_folder(memberships.sparkSession, "overlap")
    memberships = materialize(memberships, work_dir / "memberships")
    frequencies = memberships.groupBy("member").agg(count("*").alias("reach"))
    memberships_with_freq = join_totals(memberships, frequencies, "member")
    set_stats = memberships_with_freq.groupBy("set_id").agg(
        count("*").alias("size"), F.max(struct("reach", "member")).alias("widest")
    )
    set_stats = materialize(set_stats.filter("size > 1"), work_dir / "sets")
    prefix_members = (
        memberships_with_freq.filter("reach > 1")
        .join(set_stats, "set_id")
        .filter("member != widest.member")
    )

    candidate_pairs = _count_shared_members(prefix_members, sets_per_block)
    for side in "ab":
        side_stats = set_stats.toDF(f"set_{side}", f"size_{side}", f"widest_{side}")
        candidate_pairs = candidate_pairs.join(side_stats, f"set_{side}")
    # Of the two excluded members, only the less frequent one can be in both sets.
    probes = candidate_pairs.withColumns(
        {
            "member": expr("least(widest_a, widest_b).member"),
            "set_id": expr("if(widest_a <= widest_b, set_b, set_a)"),
        }
    )
    return (
        probes.join(
            memberships.withColumn("found", lit(1)), ["set_id", "member"], "left"
        )
        .selectExpr(
            "set_a",
            "set_b",
            "shared + coalesce(found, 0) AS shared",
            "size_a",
            "size_b",
        )
        .filter("shared >= 2")
    )


def _count_shared_members(prefix_members: DataFrame, sets_per_block: int) -> DataFrame:
    num_blocks = f"((reach - 1) div {sets_per_block} + 1)"
    left = prefix_members.selectExpr(
        "member", "set_id AS set_a", f"pmod(xxhash64(set_id), {num_blocks}) AS block"
    )
    right = prefix_members.selectExpr(
        "member", "set_id AS set_b", f"explode(sequence(0L, {num_blocks} - 1)) AS block"
    )
    # The join outputs far more rows than it reads, so AQE must not coalesce its partitions based
    # on input size.
    num_partitions = int(
        prefix_members.sparkSession.conf.get("spark.sql.shuffle.partitions")
    )
    join_keys = ["member", "block"]
    pairs = left.repartition(num_partitions, *join_keys).join(
        right.repartition(num_partitions, *join_keys), join_keys
    )
    return (
        pairs.filter("set_a < set_b")
        .groupBy("set_a", "set_b")
        .agg(count("*").alias("shared"))
    )

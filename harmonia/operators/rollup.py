"""Track- and credit-level facts rolled up to release groups."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from harmonia.functions.text import packed_id, unpacked_id
from harmonia.storage import saved


def release_group_recording(recording: DataFrame, track: DataFrame, release: DataFrame,
                            release_group: DataFrame) -> DataFrame:
    """One row per track: (release_group gid, release_group id, recording gid, recording id).

    Inner joins throughout; the track table is the large side and drives the
    plan. The smaller sides are broadcast by the planner only when their size
    estimate allows it.
    """
    t = track.select(F.col("recording").alias("recording_id"), F.col("release").alias("release_id"))
    rel = release.select(F.col("id").alias("release_id"), F.col("release_group").alias("release_group_id"))
    rg = release_group.select(F.col("id").alias("release_group_id"), F.col("gid").alias("release_group"))
    rec = recording.select(F.col("id").alias("recording_id"), F.col("gid").alias("recording"))
    return (t.join(rel, "release_id").join(rg, "release_group_id").join(rec, "recording_id")
            .select("release_group", "release_group_id", "recording", "recording_id"))


def release_group_recording_group(recording: DataFrame, track: DataFrame, release: DataFrame, release_group: DataFrame,
                                  membership: DataFrame) -> DataFrame:
    """Distinct (release_group gid, recording_group) pairs sharing a recording.

    Tracks meet the release groups of releases and the recording groups of recordings, both
    small beside them, and move with packed ids. The groups are written first, so that
    the join can divide a recording that is on a large share of all tracks. Pairs come out
    side by side for each release group.
    """
    albums = release.select(F.col("id").alias("release_id"), F.col("release_group").alias("release_group_id")).join(
        release_group.select(F.col("id").alias("release_group_id"), packed_id(F.col("gid")).alias("release_group")), "release_group_id")
    groups = saved(membership.join(recording.select(F.col("id").alias("recording_id")), "recording_id", "left_semi").select(
        "recording_id", packed_id(F.col("recording_group")).alias("recording_group")).distinct(), "recorded-groups")
    pairs = (track.select(F.col("recording").alias("recording_id"), F.col("release").alias("release_id"))
             .join(albums.select("release_id", "release_group"), "release_id").join(groups, "recording_id")
             .select("release_group", "recording_group").repartition("release_group").distinct().sortWithinPartitions("release_group"))
    return pairs.select(*[unpacked_id(F.col(c)).alias(c) for c in ("release_group", "recording_group")])


def release_group_artist(release_group: DataFrame, artist_credit_name: DataFrame) -> DataFrame:
    """One (release_group gid, artist) row per credit row of the group's credit; repeats kept."""
    rg = release_group.select(F.col("gid").alias("release_group"), "artist_credit")
    return rg.join(artist_credit_name.select("artist_credit", "artist"), "artist_credit").select(
        "release_group", "artist")

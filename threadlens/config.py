"""Session settings, shared-folder lookup and the tunable constants of the library."""

from __future__ import annotations

import os
import uuid

from pyspark.sql import SparkSession

# Tone thresholds of the alert routes.
NEGATIVE_COMMENT_THRESHOLD = 0.0  # compound strictly below this is a negative comment
NEGATIVE_SUBMISSION_THRESHOLD = 0.5  # negative_comment_rate at or above this alerts

# Alert topics and the message topic prefixes the jobs subscribe to.
NEGATIVE_COMMENTS_TOPIC = "Negative_Comments"
TOXIC_COMMENTS_TOPIC = "Toxic_Comments"
NEGATIVE_SUBMISSIONS_TOPIC = "Negative_Submissions"
ALERT_TOPICS = (NEGATIVE_COMMENTS_TOPIC, TOXIC_COMMENTS_TOPIC, NEGATIVE_SUBMISSIONS_TOPIC)
COMMENT_TOPIC_PREFIX = "Subreddit_Comments_"
SUBMISSION_TOPIC_PREFIX = "Subreddit_Submissions_"

# Old delimiter of the stored comment thread text.
THREAD_DELIMITER = "|----------|"

# Largest lookup table (rows) that operators broadcast to every task.  Larger
# tables are joined with a shuffle instead; AQE splits skewed partitions there.
BROADCAST_ROW_LIMIT = 2_000_000


def build_session(master: str | None = None, app_name: str = "threadlens",
                  shuffle_partitions: int | None = None, extra: dict | None = None) -> SparkSession:
    """Create or get a session with the settings the library relies on.

    UTC session time, ANSI mode left at its default, AQE with partition
    coalescing and skew-join splitting, Arrow for pandas exchange and no web UI.
    On a cluster pass ``master=None`` and let spark-submit decide.
    """
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    settings = {
        "spark.sql.session.timeZone": "UTC",
        "spark.sql.adaptive.enabled": "true",
        "spark.sql.adaptive.coalescePartitions.enabled": "true",
        # Text cleaning and scoring cost far more per byte than they shuffle, so
        # keep small post-shuffle partitions instead of packing them into 1 MB ones.
        "spark.sql.adaptive.coalescePartitions.minPartitionSize": "64k",
        "spark.sql.adaptive.skewJoin.enabled": "true",
        "spark.sql.execution.arrow.pyspark.enabled": "true",
        "spark.ui.enabled": "false",
        "spark.sql.streaming.forceDeleteTempCheckpointLocation": "true",
    }
    if shuffle_partitions:
        settings["spark.sql.shuffle.partitions"] = str(shuffle_partitions)
    settings.update(extra or {})
    for key, value in settings.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def shared_dir(spark: SparkSession) -> str:
    """The cluster's shared folder for checkpoints and intermediate tables.

    Read from ``spark.checkpoint.dir``; the library never invents a local one,
    because a folder on one machine is invisible to the other executors.
    """
    path = spark.conf.get("spark.checkpoint.dir", None)
    if not path:
        path = spark.sparkContext.getCheckpointDir()
    if not path:
        raise RuntimeError("set spark.checkpoint.dir to a folder every executor can reach")
    return path


def new_run_dir(spark: SparkSession, label: str) -> str:
    """A fresh, uniquely named folder under the shared folder for one run."""
    return os.path.join(shared_dir(spark), f"{label}-{uuid.uuid4().hex[:12]}")

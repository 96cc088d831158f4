"""Session settings, shared folders and analysis parameters."""

from __future__ import annotations

import uuid
from dataclasses import dataclass

from pyspark.sql import SparkSession

# Text form of every timestamp in the raw exports (UTC).
TIMESTAMP_FORMAT = "yyyy-MM-dd HH:mm:ss"

# The seven source columns of a raw event export, in export order.
RAW_COLUMNS = (
    "organization_id",
    "activity_name",
    "timestamp",
    "converted",
    "converted_at",
    "trial_start",
    "trial_end",
)

# Most goals or modules that reports make columns or rows of.
MAX_DEFINITION_ROWS = 100_000

# Largest activity vocabulary that is collected to build per-activity
# columns (wide features, model vectors).  Beyond it the job fails loudly
# instead of building an unbounded plan.
MAX_ACTIVITY_VOCABULARY = 20_000


@dataclass(frozen=True)
class DriverSettings:
    """Parameters of the conversion-driver analysis."""

    lift_floor: float = 1e-9
    top_k: int = 15
    chart_k: int = 12
    n_boot: int = 300
    seed: int = 42
    test_size: float = 0.3
    logistic_c: float = 1.0
    logistic_max_iter: int = 3000
    forest_trees: int = 700
    forest_min_leaf: int = 3
    forest_max_depth: int = 30
    segment_edges: tuple[float, float] = (0.33, 0.67)
    histogram_bins: int = 20
    multi_day_min: int = 2


DEFAULTS = DriverSettings()


def use_utc(spark: SparkSession) -> None:
    """Pin the session time zone to UTC: all event text is UTC."""
    if spark.conf.get("spark.sql.session.timeZone", None) != "UTC":
        spark.conf.set("spark.sql.session.timeZone", "UTC")


def shared_dir(spark: SparkSession) -> str:
    """The cluster-wide folder named by ``spark.checkpoint.dir``.

    Jobs write lineage cuts, streaming checkpoints and published tables
    below it, so every executor and a restarted driver see the same files.
    """
    path = spark.conf.get("spark.checkpoint.dir", None)
    if not path:
        path = spark.sparkContext.getConf().get("spark.checkpoint.dir", None)
    if not path:
        raise ValueError(
            "spark.checkpoint.dir is not set; set it to a folder shared by the cluster"
        )
    return path.rstrip("/")


def run_dir(spark: SparkSession, job: str) -> str:
    """A fresh folder for one run of ``job`` below the shared folder."""
    return f"{shared_dir(spark)}/trialscope/{job}/{uuid.uuid4().hex}"

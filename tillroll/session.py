"""Session helpers: building a session with sane defaults and locating
the shared folder that jobs may use for intermediate tables."""

from __future__ import annotations

import tempfile
import uuid
from datetime import date, datetime, timezone

from pyspark.sql import SparkSession

DEFAULT_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
    # Remove checkpoint files of checkpointed tables once nothing refers to them.
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
}


def build_session(app_name: str = "tillroll", master: str | None = None,
                  conf: dict[str, str] | None = None) -> SparkSession:
    """Create (or reuse) a session with adaptive execution switched on.

    Values in ``conf`` win over the defaults.  On a cluster leave ``master``
    as ``None`` so the launcher decides.
    """
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in {**DEFAULT_CONF, **(conf or {})}.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def shared_root(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir``.

    Jobs that need a place for intermediate or scratch tables write below
    it, because on a cluster it is the folder every executor can reach.
    """
    root = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    if not root:
        if not spark.sparkContext.master.startswith("local"):
            raise ValueError("spark.checkpoint.dir is not set; point it at a shared folder")
        # A local master has one machine, so its temporary folder is shared
        # by every task.
        root = tempfile.mkdtemp(prefix="tillroll-checkpoints-")
        spark.sparkContext.setCheckpointDir(root)
        spark.conf.set("spark.checkpoint.dir", root)
    return root.rstrip("/")


def new_work_dir(spark: SparkSession, name: str) -> str:
    """A fresh, uniquely named folder below :func:`shared_root`."""
    return f"{shared_root(spark)}/tillroll/{name}-{uuid.uuid4().hex[:12]}"


def resolve_run_ts(run_ts: datetime | None = None) -> datetime:
    """One run time per run, timezone-aware; naive values are read as UTC."""
    if run_ts is None:
        return datetime.now(timezone.utc).replace(microsecond=0)
    if run_ts.tzinfo is None:
        return run_ts.replace(tzinfo=timezone.utc)
    return run_ts


def run_date(run_ts: datetime) -> date:
    """The calendar date of a run time, taken in UTC."""
    return resolve_run_ts(run_ts).astimezone(timezone.utc).date()

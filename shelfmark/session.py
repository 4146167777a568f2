"""Where jobs keep what they write: the shared folder named by spark.checkpoint.dir."""

from __future__ import annotations

import tempfile
import uuid

from pyspark.errors import AnalysisException
from pyspark.sql import SparkSession


class NoSharedFolder(RuntimeError):
    """The session names no shared checkpoint folder."""


def shared_folder(spark: SparkSession) -> str:
    """The cluster's shared checkpoint folder, as configured on the session.

    A local-mode session (driver and executors in one process) without one
    gets a private temporary folder; a cluster session must name its own.
    """
    sc = spark.sparkContext
    folder = sc.getCheckpointDir() or spark.conf.get("spark.checkpoint.dir", None)
    if not folder:
        folder = sc.getConf().get("spark.checkpoint.dir", None)
    if not folder and sc.master.startswith("local"):
        folder = tempfile.mkdtemp(prefix="shelfmark-work-")
    if not folder:
        raise NoSharedFolder("set spark.checkpoint.dir to a folder every executor can reach")
    if not sc.getCheckpointDir():
        sc.setCheckpointDir(folder)
    return folder.rstrip("/")


def run_folder(spark: SparkSession, job: str) -> str:
    """A fresh folder for one run of ``job`` under the shared folder."""
    return f"{shared_folder(spark)}/shelfmark/{job}-{uuid.uuid4().hex}"


def join_path(base: str, *parts: str) -> str:
    return "/".join([base.rstrip("/"), *[p.strip("/") for p in parts]])


def read_if_present(spark: SparkSession, path: str, schema: str, kind: str = "parquet", **options):
    """The rows at ``path``, or None if nothing is there yet; any other trouble is an error."""
    try:
        return spark.read.schema(schema).format(kind).options(**options).load(path)
    except AnalysisException as e:
        if e.getCondition() != "PATH_NOT_FOUND":
            raise
        return None


def write_text(spark: SparkSession, path: str, text: str) -> None:
    """Write a small new file, in a fraction of the time that a job takes for it."""
    file = spark._jvm.org.apache.hadoop.fs.Path(path)
    out = file.getFileSystem(spark._jsc.hadoopConfiguration()).create(file, False)
    out.write(bytearray(text.encode()))
    out.close()


def remove_folder(spark: SparkSession, path: str) -> None:
    """Delete a folder that the calling job made in this run."""
    folder = spark._jvm.org.apache.hadoop.fs.Path(path)
    folder.getFileSystem(spark._jsc.hadoopConfiguration()).delete(folder, True)


class StageWriter:
    """Cuts lineage by writing intermediate tables under one run folder and reading them back.

    Each stage gets its own numbered sub-folder, so a restarted stage never
    reads another stage's partial output.  ``drop`` removes a stage that this
    writer made and that nothing reads any more.
    """

    def __init__(self, spark: SparkSession, job: str):
        self.spark = spark
        self.folder = run_folder(spark, job)
        self.count = 0

    def __call__(self, df):
        path = self._path(self.count)
        self.count += 1
        df.write.parquet(path)
        return self.spark.read.schema(df.schema).parquet(path)

    def observed(self, df, **metrics):
        """Write ``df`` like ``__call__`` and return it with ``metrics`` computed by the same job."""
        from pyspark.sql import Observation

        seen = Observation(f"stage-{self.count}")
        back = self(df.observe(seen, *[m.alias(k) for k, m in metrics.items()]))
        return back, seen.get

    def drop(self, stage: int) -> None:
        """Delete the written stage number ``stage``."""
        remove_folder(self.spark, self._path(stage))

    def _path(self, stage: int) -> str:
        return join_path(self.folder, f"stage-{stage:05d}")

"""Session-level helpers: the shared work folder and Hadoop file-system access.

Jobs that must write (exports, quarantine tables, streaming sinks, lineage cuts)
write under the shared folder the cluster names in ``spark.checkpoint.dir``, so
every executor and a restarted driver see the same files. The folder is read from
the session; only a local-mode session without one gets a fresh folder of its
own, because there the driver's disk is the only disk.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession


def shared_dir(spark: SparkSession) -> str:
    """The folder named by ``spark.checkpoint.dir`` (set one for local runs that lack it)."""
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if configured:
        return configured.rstrip("/")
    current = spark.sparkContext.getCheckpointDir()
    if current:
        return current.rstrip("/")
    if not spark.sparkContext.master.startswith("local"):
        raise RuntimeError("set spark.checkpoint.dir to a folder shared by the whole cluster")
    folder = tempfile.mkdtemp(prefix="ledgerline-")
    spark.conf.set("spark.checkpoint.dir", folder)
    return folder


def ensure_checkpoint_dir(spark: SparkSession) -> str:
    """Make ``DataFrame.checkpoint()`` usable: point the context at the shared folder."""
    folder = shared_dir(spark)
    if not spark.sparkContext.getCheckpointDir():
        spark.sparkContext.setCheckpointDir(folder)
    return folder


def new_work_path(spark: SparkSession, purpose: str) -> str:
    """A fresh, unique path under the shared folder for one run of one job."""
    return f"{shared_dir(spark)}/ledgerline/{purpose}/{uuid.uuid4().hex}"


class HadoopFS:
    """Thin access to the Hadoop FileSystem of a path, through the session's JVM."""

    def __init__(self, spark: SparkSession, path: str):
        jvm = spark.sparkContext._jvm
        self._jvm = jvm
        self._gateway = spark.sparkContext._gateway
        conf = spark.sparkContext._jsc.hadoopConfiguration()
        self._path_cls = jvm.org.apache.hadoop.fs.Path
        self.fs = self._path_cls(path).getFileSystem(conf)
        # Local disks wrap files with checksum side files; renames for publication
        # go through the raw file system so no checksum file follows the data.
        is_checksummed = jvm.org.apache.hadoop.fs.ChecksumFileSystem._java_lang_class.isInstance(self.fs)
        self.plain = self.fs.getRawFileSystem() if is_checksummed else self.fs
        self.on_disk = self.fs.getScheme() == "file"

    def path(self, p: str):
        return self._path_cls(p)

    def disk_path(self, p: str) -> str:
        """The plain path of ``p`` on a local or mounted disk."""
        return self.path(p).toUri().getPath()

    def exists(self, p: str) -> bool:
        return bool(self.fs.exists(self.path(p)))

    def list_names(self, folder: str) -> list[str]:
        return sorted(s.getPath().getName() for s in self.fs.listStatus(self.path(folder)))

    def rename(self, src: str, dst: str) -> bool:
        return bool(self.plain.rename(self.path(src), self.path(dst)))

    def replace_file(self, src: str, dst: str) -> None:
        """Put the file ``src`` in the place of ``dst`` in one step, whether or not ``dst`` exists."""
        if self.plain is not self.fs:  # a local disk replaces on rename
            if not self.plain.rename(self.path(src), self.path(dst)):
                raise OSError(f"could not move {src} to {dst}")
            return
        fs = self._jvm.org.apache.hadoop.fs
        overwrite = self._gateway.new_array(fs.Options.Rename, 1)
        overwrite[0] = fs.Options.Rename.OVERWRITE
        fs.FileContext.getFileContext(self.fs.getUri(), self.fs.getConf()).rename(self.path(src), self.path(dst), overwrite)

    def delete(self, p: str, recursive: bool = True) -> bool:
        return bool(self.fs.delete(self.path(p), recursive))

    def mkdirs(self, p: str) -> bool:
        return bool(self.fs.mkdirs(self.path(p)))

    def qualify(self, p: str) -> str:
        return str(self.fs.makeQualified(self.path(p)))

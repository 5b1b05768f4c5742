"""Small file operations on any Hadoop-supported path (local, HDFS, object stores).

Tables are published by writing their data to a fresh folder and then an
atomic commit file pointing at it, so readers never see a half-written table.
"""

from __future__ import annotations

import datetime as dt
import json
import os
import tempfile
import uuid

from pyspark.sql import SparkSession


def shared_dir(spark: SparkSession) -> str:
    """The cluster's shared folder (``spark.checkpoint.dir``).

    A local session that names none gets a fresh local folder. On a cluster
    each machine would see its own, so there the setting is required.
    """
    sc = spark.sparkContext
    d = spark.conf.get("spark.checkpoint.dir", None) or sc.getConf().get("spark.checkpoint.dir", None)
    if not d:
        d = sc.getCheckpointDir()
    if not d:
        if not sc.master.startswith("local") or sc.master.startswith("local-cluster"):
            raise ValueError("set spark.checkpoint.dir to a folder that all executors share")
        d = tempfile.mkdtemp(prefix="ledgerspark-")
        spark.conf.set("spark.checkpoint.dir", d)
    if not sc.getCheckpointDir():
        sc.setCheckpointDir(d)
    return d.rstrip("/")


def new_run_dir(spark: SparkSession, purpose: str) -> str:
    """A folder no other run uses: ``<shared>/ledgerspark/<purpose>/<stamp>-<uuid>``."""
    stamp = dt.datetime.now(dt.timezone.utc).strftime("%Y%m%dT%H%M%S")
    return f"{shared_dir(spark)}/ledgerspark/{purpose}/{stamp}-{uuid.uuid4().hex[:8]}"


def unique_name() -> str:
    return uuid.uuid4().hex


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), p


def write_text_atomic(spark: SparkSession, path: str, text: str) -> None:
    """Write ``text`` to a temporary sibling, then rename it into place."""
    fs, target = _fs(spark, path)
    jvm = spark.sparkContext._jvm
    tmp = jvm.org.apache.hadoop.fs.Path(f"{path}.tmp-{unique_name()}")
    out = fs.create(tmp, True)
    out.write(bytearray(text.encode("utf-8")))
    out.close()
    if not fs.rename(tmp, target):
        raise OSError(f"could not publish {path}")


def read_text(spark: SparkSession, path: str) -> str | None:
    fs, p = _fs(spark, path)
    if not fs.exists(p):
        return None
    jvm = spark.sparkContext._jvm
    stream = fs.open(p)
    try:
        return jvm.org.apache.commons.io.IOUtils.toString(stream, "UTF-8")
    finally:
        stream.close()


def exists(spark: SparkSession, path: str) -> bool:
    fs, p = _fs(spark, path)
    return bool(fs.exists(p))


def full_path(spark: SparkSession, path: str) -> str:
    """The path with its file system, the same from any working folder."""
    fs, p = _fs(spark, path)
    return fs.makeQualified(p).toString()


def is_dir(spark: SparkSession, path: str) -> bool:
    fs, p = _fs(spark, path)
    return bool(fs.exists(p)) and bool(fs.getFileStatus(p).isDirectory())


def list_files(spark: SparkSession, folder: str) -> list[str]:
    fs, p = _fs(spark, folder)
    if not fs.exists(p):
        return []
    names = (s.getPath().getName() for s in fs.listStatus(p) if s.isFile())
    return sorted(n for n in names if ".tmp-" not in n)


def delete_own(spark: SparkSession, path: str) -> None:
    """Remove a folder this run created itself (never an input or setting)."""
    fs, p = _fs(spark, path)
    fs.delete(p, True)


def create_new(spark: SparkSession, path: str, text: str) -> bool:
    """Create ``path`` with ``text`` at once; False, with nothing changed, if it is there already.

    The text is written beside it first. A link or a rename then refuses an
    existing target, so of several writers exactly one succeeds.
    """
    fs, target = _fs(spark, path)
    tmp = f"{path}.tmp-{unique_name()}"
    write_text_atomic(spark, tmp, text)
    local = fs.makeQualified(target).toUri()
    if local.getScheme() != "file":
        if not fs.exists(target) and fs.rename(_fs(spark, tmp)[1], target):
            return True
        delete_own(spark, tmp)
        return False
    try:
        os.link(fs.makeQualified(_fs(spark, tmp)[1]).toUri().getPath(), local.getPath())
        return True
    except FileExistsError:
        return False
    finally:
        delete_own(spark, tmp)


def published_number(spark: SparkSession, pointer: str) -> int:
    """How many values were published so far; give it to ``publish`` to build on the latest one."""
    numbers = list_files(spark, pointer)
    return int(numbers[-1]) + 1 if numbers else 0


def publish(spark: SparkSession, pointer: str, value: str, after: int | None = None) -> bool:
    """Make ``value`` what ``read_published`` gives for ``pointer``.

    A pointer is a folder of numbered files of which the highest counts. Each
    number is created once, so no writer replaces another's value. With
    ``after``, the value counts only if nothing was published since
    ``published_number`` gave that number; otherwise False is returned, and the
    caller starts again from the latest value.
    """
    if after is not None:
        return create_new(spark, f"{pointer}/{after:020d}", value)
    while not create_new(spark, f"{pointer}/{published_number(spark, pointer):020d}", value):
        pass
    return True


def read_published(spark: SparkSession, pointer: str, number: int | None = None) -> str | None:
    """The latest published value, or that before which ``number`` were published; None if there is none."""
    names = list_files(spark, pointer)
    if number is not None:
        names = [n for n in names if int(n) == number]
    return read_text(spark, f"{pointer}/{names[-1]}") if names else None


def write_json_atomic(spark: SparkSession, path: str, obj) -> None:
    write_text_atomic(spark, path, json.dumps(obj, default=str, ensure_ascii=False))


def read_json(spark: SparkSession, path: str):
    t = read_text(spark, path)
    return None if t is None else json.loads(t)

"""Runs that count as a whole or not at all.

A run writes its tables to a new folder and then commits: it creates a small
file, named by the run's number, that names the folder. Readers follow the
files, so a run that stopped on the way was never there. The file must not
exist yet. Of two runs that start from the same state only the first can
commit; the other learns of it and starts over from the new state.
"""

from __future__ import annotations

import uuid
from typing import NamedTuple

from py4j.protocol import Py4JJavaError
from pyspark.sql import SparkSession

LOG = "commits"


class Run(NamedTuple):
    number: int
    folder: str


class Overtaken(Exception):
    """Another run committed first; nothing of this one counts."""


def committed_runs(spark: SparkSession, target: str) -> list[Run]:
    """The runs that count, oldest first."""
    jvm, conf = spark.sparkContext._jvm, spark.sparkContext._jsc.hadoopConfiguration()
    pattern = jvm.org.apache.hadoop.fs.Path(f"{target}/{LOG}/*.run")
    files = pattern.getFileSystem(conf).globStatus(pattern) or []
    names = [f.getPath().getName() for f in files if f.getLen()]
    if not names:
        return []
    lines = spark.read.text([f"{target}/{LOG}/{name}" for name in names]).collect()
    runs = (line.value.split(" ", 1) for line in lines)
    return sorted(Run(int(number), f"{target}/{folder}") for number, folder in runs)


def new_run(target: str) -> str:
    """A fresh folder for the tables of one run."""
    return f"{target}/runs/{uuid.uuid4().hex}"


def commit_run(spark: SparkSession, target: str, number: int, folder: str) -> Run:
    """Make a run count as ``number``; raises ``Overtaken`` if another run has that number."""
    jvm, conf = spark.sparkContext._jvm, spark.sparkContext._jsc.hadoopConfiguration()
    path = jvm.org.apache.hadoop.fs.Path(f"{target}/{LOG}/{number:08d}.run")
    try:
        out = path.getFileSystem(conf).create(path, False)
    except Py4JJavaError as error:
        if "FileAlreadyExists" in error.java_exception.getClass().getName():
            raise Overtaken(f"run {number} of {target} was committed by another writer") from error
        raise
    out.write(f"{number} {folder.removeprefix(f'{target}/')}\n".encode())
    out.close()
    return Run(number, folder)

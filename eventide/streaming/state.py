"""Versioned, write-once state tables for jobs that run in steps.

A version ``n`` of a table is a folder ``v<n>-<attempt>`` written once by one
attempt; it counts once its ``_SUCCESS`` marker exists. Nothing is ever
overwritten or deleted: a failed or repeated attempt writes a new folder and
readers take the committed one (the first completed attempt in name order;
attempts of one version compute the same content). Step ``b`` reads the newest
committed version below ``b``, so a retried step sees the same inputs and a
restarted job resumes from the last committed step. Versions live on the
shared file system, so losing an executor never loses state.
"""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession

VERSION_PREFIX = "v"


def new_attempt() -> str:
    return uuid.uuid4().hex[:12]


def version_name(version: int, attempt: str | None = None) -> str:
    """Folder name of a new attempt at ``version`` (a fresh attempt id unless given)."""
    return f"{VERSION_PREFIX}{version:09d}-{attempt or new_attempt()}"


def version_path(state_dir: str, version: int, attempt: str | None = None) -> str:
    return f"{state_dir}/{version_name(version, attempt)}"


def _filesystem(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    hadoop_path = jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), hadoop_path


def path_exists(spark: SparkSession, path: str) -> bool:
    fs, hadoop_path = _filesystem(spark, path)
    return bool(fs.exists(hadoop_path))


def is_directory(spark: SparkSession, path: str) -> bool:
    fs, hadoop_path = _filesystem(spark, path)
    return bool(fs.exists(hadoop_path) and fs.getFileStatus(hadoop_path).isDirectory())


def partition_values(spark: SparkSession, root: str, column: str) -> list[int]:
    """Values ``v`` of the folders ``root/<column>=v``."""
    fs, pattern = _filesystem(spark, f"{root}/{column}=*")
    return [int(st.getPath().getName().split("=", 1)[1]) for st in (fs.globStatus(pattern) or [])]


def committed_attempts(spark: SparkSession, state_dir: str) -> dict[int, str]:
    """``{version: attempt}`` for every version with a completed attempt."""
    fs, pattern = _filesystem(spark, f"{state_dir}/{VERSION_PREFIX}*-*/_SUCCESS")
    found: dict[int, str] = {}
    for name in sorted(st.getPath().getParent().getName() for st in (fs.globStatus(pattern) or [])):
        digits, attempt = name[len(VERSION_PREFIX) :].split("-", 1)
        found.setdefault(int(digits), attempt)
    return found


def committed_attempt(spark: SparkSession, state_dir: str, version: int) -> str | None:
    """The committed attempt of one version, found with a single glob."""
    jvm = spark.sparkContext._jvm
    fs, _ = _filesystem(spark, state_dir)
    pattern = jvm.org.apache.hadoop.fs.Path(f"{state_dir}/{VERSION_PREFIX}{version:09d}-*/_SUCCESS")
    names = sorted(st.getPath().getParent().getName() for st in (fs.globStatus(pattern) or []))
    return names[0].split("-", 1)[1] if names else None


def committed_versions(spark: SparkSession, state_dir: str) -> list[int]:
    return sorted(committed_attempts(spark, state_dir))


def latest_version_path(spark: SparkSession, state_dir: str, before: int | None = None) -> str | None:
    """Path of the newest committed version, below ``before`` when given.

    A step normally follows the one before it, so version ``before - 1`` is
    probed first; only a gap falls back to listing every version.
    """
    if before is not None and before > 0:
        attempt = committed_attempt(spark, state_dir, before - 1)
        if attempt is not None:
            return version_path(state_dir, before - 1, attempt)
    attempts = committed_attempts(spark, state_dir)
    versions = [v for v in sorted(attempts) if before is None or v < before]
    return version_path(state_dir, versions[-1], attempts[versions[-1]]) if versions else None


def next_version(spark: SparkSession, state_dir: str) -> int:
    versions = committed_versions(spark, state_dir)
    return versions[-1] + 1 if versions else 0

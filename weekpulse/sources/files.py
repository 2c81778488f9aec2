"""Opening files in shared storage from Python tasks.

Spark reads and writes tables by itself.  Tasks that need single files, such
as archives, open them through Arrow's file systems, with the settings the
session has for its object store.
"""

from __future__ import annotations

import re
import sys
from collections.abc import Callable

from pyarrow import fs
from pyspark import cloudpickle
from pyspark.sql import SparkSession

cloudpickle.register_pickle_by_value(sys.modules[__name__])

_S3A = "fs.s3a."
_S3A_SETTINGS = ("endpoint", "endpoint.region", "access.key", "secret.key", "session.token", "path.style.access", "connection.ssl.enabled")


def open_storage(uri: str, settings: dict[str, str | None]) -> tuple[fs.FileSystem, str]:
    """The file system of a path or URI, and the path in it; ``settings`` are those of ``s3a://`` stores, without their prefix."""
    if not re.match(r"\w+:", uri):
        return fs.LocalFileSystem(), uri
    if not re.match(r"s3[an]?://", uri):
        # Spark writes local URIs with a single slash.
        return fs.FileSystem.from_uri(re.sub(r"^file:/+", "file:///", uri))
    scheme, _, endpoint = (settings.get("endpoint") or "").rpartition("://")
    options = {
        "access_key": settings.get("access.key"),
        "secret_key": settings.get("secret.key"),
        "session_token": settings.get("session.token"),
        "region": settings.get("endpoint.region"),
        "endpoint_override": endpoint,
        "scheme": scheme or ("http" if settings.get("connection.ssl.enabled") == "false" else "https"),
        "force_virtual_addressing": bool(endpoint) and settings.get("path.style.access") != "true",
    }
    return fs.S3FileSystem(**{name: value for name, value in options.items() if value}), uri.partition("://")[2]


def storage_opener(spark: SparkSession) -> Callable[[str], tuple[fs.FileSystem, str]]:
    """:func:`open_storage` with the session's settings, for use in tasks."""
    conf = spark.sparkContext._jsc.hadoopConfiguration()
    settings = {name: conf.get(_S3A + name) for name in _S3A_SETTINGS}
    return lambda uri: open_storage(uri, settings)

"""Session settings and shipping this package to Python workers.

Decoding, script text, addresses and JSON display run in Python workers,
which must be able to import ``blockframe``. On a cluster, install the
package on the executors or pass it with ``--py-files``; ``ship_package``
does the latter at run time.
"""

from __future__ import annotations

import hashlib
import io
import os
import tempfile
import zipfile

from pyspark.sql import SparkSession

RECOMMENDED_CONF = {
    # Block rows are large (a block can be a megabyte and more), so Arrow
    # batches to Python are kept small in rows.
    "spark.sql.execution.arrow.maxRecordsPerBatch": "64",
    "spark.sql.execution.arrow.maxBytesPerBatch": str(4 * 1024 * 1024),
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
}

_shipped: set[str] = set()


def configure(builder: SparkSession.Builder) -> SparkSession.Builder:
    for key, value in RECOMMENDED_CONF.items():
        builder = builder.config(key, value)
    return builder


def _package_zip() -> bytes:
    root = os.path.dirname(os.path.abspath(__file__))
    buf = io.BytesIO()
    with zipfile.ZipFile(buf, "w", zipfile.ZIP_DEFLATED) as zf:
        for folder, _, files in sorted(os.walk(root)):
            for name in sorted(files):
                if name.endswith(".py"):
                    full = os.path.join(folder, name)
                    arc = os.path.join("blockframe", os.path.relpath(full, root))
                    info = zipfile.ZipInfo(arc, date_time=(2016, 1, 1, 0, 0, 0))
                    with open(full, "rb") as fh:
                        zf.writestr(info, fh.read())
    return buf.getvalue()


def ship_package(spark: SparkSession) -> None:
    """Make ``blockframe`` importable on Python workers, once per application.

    The package is zipped into the folder from which Spark's driver serves
    added files, and executors fetch it from there whatever storage the
    tables are on.
    """
    sc = spark.sparkContext
    if sc.applicationId in _shipped:
        return
    data = _package_zip()
    name = f"blockframe-{hashlib.sha256(data).hexdigest()[:16]}.zip"
    path = os.path.join(tempfile.mkdtemp(prefix="blockframe-pkg-"), name)
    with open(path, "wb") as fh:
        fh.write(data)
    sc.addPyFile(path)
    _shipped.add(sc.applicationId)


ARROW_BATCH_BYTES = 4 * 1024 * 1024


def bound_arrow_batches(spark: SparkSession) -> None:
    """Keep Arrow batches sent to Python at about 4 MB.

    Row counts alone do not bound memory when a row is a whole block, and a
    worker's Python objects take many times the bytes of a batch. So the byte
    limit is lowered to this value when the session allows more.
    """
    key = "spark.sql.execution.arrow.maxBytesPerBatch"
    current = _bytes(spark.conf.get(key, None))
    if current is None or current > ARROW_BATCH_BYTES:
        spark.conf.set(key, str(ARROW_BATCH_BYTES))


def _bytes(text: str | None) -> int | None:
    """A Spark byte size such as ``67108864b`` or ``64m`` in bytes; None if absent or unreadable."""
    if not text:
        return None
    value = text.strip().lower()
    scale = 1
    for suffix, factor in (("kb", 1 << 10), ("mb", 1 << 20), ("gb", 1 << 30), ("k", 1 << 10),
                           ("m", 1 << 20), ("g", 1 << 30), ("b", 1)):
        if value.endswith(suffix):
            value, scale = value[: -len(suffix)], factor
            break
    try:
        return int(value) * scale
    except ValueError:
        return None

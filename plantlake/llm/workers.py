"""The package on Spark's Python workers."""

from __future__ import annotations

import os
import shutil
import tempfile

from pyspark.sql import SparkSession

import plantlake

_shipped: set[str] = set()


def python_session() -> SparkSession:
    """The active session, after sending this package to its Python workers once.

    Spark distributes the archive itself, so the workers need neither a shared folder
    nor an installed copy. A package that already came as an archive is left alone.
    """
    spark = SparkSession.active()
    context = spark.sparkContext
    folder = os.path.dirname(os.path.abspath(plantlake.__file__))
    if context.applicationId not in _shipped and os.path.isdir(folder):
        archive = os.path.join(tempfile.mkdtemp(prefix="plantlake-code-"), "plantlake")
        shutil.make_archive(archive, "zip", os.path.dirname(folder), os.path.basename(folder))
        context.addPyFile(f"{archive}.zip")
        _shipped.add(context.applicationId)
    return spark

"""Distribute this package to executors for jobs that run Python code on them."""

import uuid
import zipfile
from pathlib import Path

from pyspark import SparkFiles
from pyspark.sql import SparkSession

_PACKAGE = Path(__file__).parents[1]


def ship_package(spark: SparkSession) -> None:
    """Zip the package and ship it to all current and future executors, unless already shipped.

    The archive is written under the ``SparkFiles`` root, so Spark can serve it for the lifetime of
    the application.
    """
    sc = spark.sparkContext
    if not _PACKAGE.is_dir() or any(
        f"/{_PACKAGE.name}-code-" in f for f in sc.listFiles
    ):
        return
    folder = Path(SparkFiles.getRootDirectory(), "outgoing")
    folder.mkdir(exist_ok=True)
    archive_path = folder / f"{_PACKAGE.name}-code-{uuid.uuid4().hex}.zip"
    with zipfile.ZipFile(archive_path, "w") as archive:
        for file in (*_PACKAGE.rglob("*.py"), *_PACKAGE.rglob("*.toml")):
            archive.writestr(
                file.relative_to(_PACKAGE.parent).as_posix(), file.read_bytes()
            )
    sc.addPyFile(str(archive_path))

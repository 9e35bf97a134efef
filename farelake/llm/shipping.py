"""Distribute this library to the Python workers, so executors only need its third-party dependencies installed."""

import io
import os
import re
import zipfile
from collections.abc import Iterator
from importlib.resources import files
from importlib.resources.abc import Traversable
from weakref import WeakSet

from pyspark.sql import SparkSession

import farelake
from farelake.sources.files import Folder
from farelake.workspace import new_folder, unique_name

_SHIPPED_CONTEXTS = WeakSet()


def ship_library(spark: SparkSession) -> None:
    """Add the library to every Python worker's import path. Repeat calls for the same SparkContext are no-ops."""
    sc = spark.sparkContext
    if sc in _SHIPPED_CONTEXTS:
        return
    if re.fullmatch(r"local(\[.*\])?", sc.master):
        # Use PYTHONPATH: workers run on this machine, and an isolated local session would not expose added files to them.
        paths = [
            os.path.dirname(farelake.__path__[0]),
            sc.environment.get("PYTHONPATH"),
        ]
        sc.environment["PYTHONPATH"] = os.pathsep.join(filter(None, paths))
    else:
        folder = Folder(spark, new_folder(spark, "code"))
        archive_name = f"{unique_name('farelake')}.zip"
        folder.write_bytes(archive_name, _zip_library())
        sc.addPyFile(f"{folder.uri().rstrip('/')}/{archive_name}")
    _SHIPPED_CONTEXTS.add(sc)


def _zip_library() -> bytes:
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w") as archive:
        for module_path, module in _iter_modules(files(farelake), farelake.__name__):
            archive.writestr(module_path, module.read_bytes())
    return buffer.getvalue()


def _iter_modules(package: Traversable, path: str) -> Iterator[tuple[str, Traversable]]:
    for child in package.iterdir():
        if child.is_dir():
            yield from _iter_modules(child, f"{path}/{child.name}")
        elif child.name.endswith(".py"):
            yield f"{path}/{child.name}", child

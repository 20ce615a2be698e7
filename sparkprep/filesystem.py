"""Filesystem helpers for operations that Spark's readers and writers do not support."""

from __future__ import annotations

import os
import re
import sys

from pyarrow import fs
from pyspark import cloudpickle

_SCHEME_AND_HOST = r"^[A-Za-z][A-Za-z0-9+.-]*:(//[^/]*)?"


def register_pickle_by_value(module_name: str) -> None:
    """Register a module to be pickled by value, so it does not need to be installed on executors."""
    cloudpickle.register_pickle_by_value(sys.modules[module_name])


def get_absolute_path(location: str) -> str:
    """Return the absolute path of a location, without scheme, host or trailing slash."""
    return os.path.abspath(re.sub(_SCHEME_AND_HOST, "", location) or "/").rstrip("/")


def resolve_filesystem(location: str) -> tuple[fs.FileSystem, str]:
    """Resolve a Spark path or URI to a PyArrow filesystem and the path within it."""
    scheme_match = re.match(_SCHEME_AND_HOST, location)
    if scheme_match is None or location.startswith("file:"):
        return fs.LocalFileSystem(), get_absolute_path(location)
    filesystem, bucket = fs.FileSystem.from_uri(
        re.sub(r"^s3[an]:", "s3:", scheme_match.group())
    )
    return filesystem, bucket.rstrip("/") + get_absolute_path(location)


def file_info(location: str) -> fs.FileInfo:
    filesystem, path = resolve_filesystem(location)
    return filesystem.get_file_info(path)


def make_folder(location: str) -> None:
    filesystem, path = resolve_filesystem(location)
    filesystem.create_dir(path)


def is_folder(location: str) -> bool:
    return file_info(location).type == fs.FileType.Directory


register_pickle_by_value(__name__)

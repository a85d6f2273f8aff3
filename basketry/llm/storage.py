"""Files in the cluster's shared storage, as tasks read and write them."""

from __future__ import annotations

import re

import pyarrow.fs as pafs


def locate(uri: str) -> tuple[pafs.FileSystem, str]:
    """The file system and path behind a URI or absolute path, as Spark writes them."""
    return pafs.FileSystem.from_uri(re.sub(r"^file:/+", "file:///", uri))

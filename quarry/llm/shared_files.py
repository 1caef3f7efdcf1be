"""Opening files on the cluster's shared storage from inside a task.

Locations are URIs (``file:``, ``hdfs:``, ``s3:``, ``gs:``) or absolute paths, the forms a
checkpoint folder is named in.
"""

from __future__ import annotations

from pyarrow import fs


def locate(uri: str) -> tuple[fs.FileSystem, str]:
    """The file system of a location and the path within it."""
    if uri.startswith("file:/"):
        return fs.LocalFileSystem(), "/" + uri[len("file:"):].lstrip("/")
    return fs.FileSystem.from_uri(uri)

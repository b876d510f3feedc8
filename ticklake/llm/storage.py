"""Access shared storage from Python tasks."""

import os
import re

from pyarrow import fs


def open_storage(path: str) -> tuple[fs.FileSystem, str]:
    """Resolve a Spark-style path to an Arrow file system and the path within it."""
    if local_match := re.fullmatch(r"file:(?://)?(/.*)", path):
        return fs.LocalFileSystem(), local_match[1]
    if "://" not in path:
        return fs.LocalFileSystem(), os.path.abspath(path)
    return fs.FileSystem.from_uri(re.sub(r"^s3[an]:", "s3:", path))

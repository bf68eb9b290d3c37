"""Executor-side access to shared storage, for files that Spark has no reader or writer for."""

from __future__ import annotations

import re
import string
from urllib.parse import quote

from pyarrow import fs


def resolve_filesystem(uri: str) -> tuple[fs.FileSystem, str]:
    """Return the Arrow file system and path for a Hadoop URI (local or mounted, HDFS, S3, GCS, Azure)."""
    return fs.FileSystem.from_uri(
        re.sub(r"\As3[an]:", "s3:", quote(uri, safe=string.punctuation))
    )

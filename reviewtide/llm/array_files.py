"""Arrow IPC files of named arrays, which tasks write to the shared directory and memory-map."""

from __future__ import annotations

import uuid
from collections.abc import Mapping

import numpy as np
import pyarrow as pa
from pyarrow import fs


def write_arrays(path: str, arrays: Mapping[str, np.ndarray]) -> None:
    """Write the arrays to ``path`` atomically so that tasks can be retried safely."""
    filesystem, fs_path = _resolve_filesystem(path)
    batch = pa.record_batch(
        {
            name: pa.LargeListArray.from_arrays([0, len(a)], a)
            for name, a in arrays.items()
        }
    )
    staging_path = f"{fs_path}.{uuid.uuid4().hex}.staged"
    with filesystem.open_output_stream(staging_path) as stream, pa.ipc.new_file(
        stream, batch.schema
    ) as writer:
        writer.write_batch(batch)
    filesystem.move(staging_path, fs_path)


def memory_map_arrays(path: str) -> dict[str, np.ndarray]:
    """Load read-only arrays. Mounted files are paged in on demand; object store files are downloaded in full."""
    filesystem, fs_path = _resolve_filesystem(path)
    source = (
        pa.memory_map(fs_path)
        if isinstance(filesystem, fs.LocalFileSystem)
        else filesystem.open_input_file(fs_path)
    )
    batch = pa.ipc.open_file(source).get_batch(0)
    return {name: batch[name].values.to_numpy() for name in batch.schema.names}


def _resolve_filesystem(path: str) -> tuple[fs.FileSystem, str]:
    """Return the Arrow filesystem and path for a Hadoop-qualified path, which is not URL-encoded."""
    if path.startswith("file:"):
        return fs.LocalFileSystem(), "/" + path.removeprefix("file:").lstrip("/")
    return fs.FileSystem.from_uri(path.replace("s3a://", "s3://", 1))

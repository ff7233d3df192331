"""A built-in Parquet writer for :class:`tailrace.sinks.custom.CustomSink` that depends only on PyArrow."""

import uuid
from collections.abc import Mapping
from typing import Any

import pyarrow as pa
from pyarrow import fs, parquet


def write_chunk_file(
    chunk_id: str, rows: pa.Table, settings: Mapping[str, Any]
) -> None:
    """Atomically write a chunk to ``<chunk_id>.parquet`` in ``settings["folder"]``."""
    filesystem, output_dir = fs.FileSystem.from_uri(settings["folder"])
    filesystem.create_dir(output_dir)
    temp_path = f"{output_dir}/_draft-{uuid.uuid4().hex}"
    parquet.write_table(rows, temp_path, filesystem=filesystem)
    filesystem.move(temp_path, f"{output_dir}/{chunk_id}.parquet")

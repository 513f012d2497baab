"""Write large numbers of small text files with caller-defined names."""

import posixpath
import sys
import uuid
from collections.abc import Iterator
from functools import cache
from itertools import chain, groupby, pairwise
from operator import itemgetter

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import cloudpickle
from pyspark.sql import DataFrame

from reportloom.folders import HadoopFolder

_BUFFER_BYTES = 2**16

# Pickle this module by value, so that executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


def write_block_files(lines: DataFrame, folder: str, header: str = "") -> None:
    """Write each row's ``text`` to the relative path in its ``file`` column, ordered by ``line``.

    Spark's built-in writer would need one folder per file and would move them serially on commit. Instead,
    Spark sorts the lines by file and the tasks stream them to the destination through PyArrow filesystems.
    Each file is written atomically, and task retries are idempotent.
    """
    filesystem, root = HadoopFolder(lines.sparkSession, folder).for_tasks()
    filesystem.create_dir(root)

    def write_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        create_dir = cache(filesystem.create_dir)
        for name, buffers in groupby(
            chain.from_iterable(map(_iter_file_buffers, batches)), itemgetter(0)
        ):
            path = posixpath.join(root, name)
            temp_path = posixpath.join(posixpath.dirname(path), f".{uuid.uuid4().hex}")
            create_dir(posixpath.dirname(path))
            with filesystem.open_output_stream(
                temp_path, compression=None, buffer_size=_BUFFER_BYTES
            ) as output:
                output.write(header.encode())
                output.writelines(buffer for _, buffer in buffers)
            filesystem.move(temp_path, path)
        return iter(())

    sorted_lines = lines.repartition("file").sortWithinPartitions("file", "line")
    encoded = sorted_lines.select("file", sorted_lines["text"].cast("binary"))
    encoded.mapInArrow(write_partition, "file string").write.save(
        format="noop", mode="append"
    )


def _iter_file_buffers(batch: pa.RecordBatch) -> Iterator[tuple[str, pa.Buffer]]:
    """Split a sorted batch into (file name, buffer) pairs. Arrow already stores each file's lines contiguously."""
    files = pc.run_end_encode(batch["file"])
    texts = batch["text"].cast(pa.large_binary())
    _, offsets, data = texts.buffers()
    file_offsets = np.frombuffer(offsets, np.int64, len(texts) + 1, 8 * texts.offset)[
        np.append(0, files.run_ends)
    ]
    return zip(
        files.values.to_pylist(),
        (data[start:end] for start, end in pairwise(file_offsets.tolist())),
    )

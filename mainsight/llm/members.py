"""Multi-member gzip files with random access to each member by offset and length.

Spark's built-in readers and writers do not support this, so tasks open these files through Arrow's
filesystem API.
"""

import hashlib
import uuid
import zlib
from collections.abc import Iterable, Iterator
from functools import cached_property

from pyarrow import NativeFile
from pyarrow.fs import FileSystem, SubTreeFileSystem
from pyspark.sql import SparkSession

from mainsight.llm.batches import BoundedCache

# The zlib `wbits` value that selects the gzip format.
_GZIP_WBITS = 31
_STRIDE = 1 << 15


class GzipMemberStore:
    """A serialisable handle to a directory of gzip files that all executors can access."""

    def __init__(self, spark: SparkSession, directory: str):
        path = spark._jvm.org.apache.hadoop.fs.Path(directory)
        qualified_path = path.getFileSystem(
            spark._jsc.hadoopConfiguration()
        ).makeQualified(path)
        self._uri = qualified_path.toUri().toASCIIString().replace("s3a://", "s3://", 1)

    def write(self, members: Iterable[bytes], suffix: str) -> tuple[str, list[int]]:
        """Write a gzip file and return its name and the offsets of its member boundaries.

        The file is moved to a content-addressed name once complete. Task retries are therefore
        idempotent, and a failed task leaves only a hidden temporary file.
        """
        self._files.base_fs.create_dir(self._files.base_path)
        temp_name = f"_draft-{uuid.uuid4().hex}"
        digest = hashlib.sha256()
        offsets = [0]
        with self._files.open_output_stream(temp_name, buffer_size=1 << 20) as stream:
            for member in members:
                compressed = zlib.compress(member, 3, _GZIP_WBITS)
                stream.write(compressed)
                digest.update(compressed)
                offsets.append(offsets[-1] + len(compressed))
        name = digest.hexdigest()[:24] + suffix
        self._files.move(temp_name, name)
        return name, offsets

    def read(self, name: str, offset: int, length: int) -> bytes:
        """Fetch one member with a range read and decompress it."""
        return zlib.decompress(self._open[name].read_at(length, offset), _GZIP_WBITS)

    def scan(self, name: str) -> Iterator[tuple[int, int, bytes]]:
        """Yield each member's offset, length and content, holding one in memory at a time."""
        with self._files.open_input_stream(
            name, compression=None, buffer_size=1 << 20
        ) as stream:
            offset, buffer = 0, b""
            while buffer := buffer or stream.read(_STRIDE):
                decompressor, chunks, length = zlib.decompressobj(_GZIP_WBITS), [], 0
                while not decompressor.eof:
                    if not (buffer := buffer or stream.read(_STRIDE)):
                        raise EOFError(f"{name} ends inside the member at {offset}")
                    chunks.append(decompressor.decompress(buffer))
                    length += len(buffer) - len(decompressor.unused_data)
                    buffer = decompressor.unused_data
                yield offset, length, b"".join(chunks)
                offset += length

    @cached_property
    def _files(self) -> SubTreeFileSystem:
        filesystem, path = FileSystem.from_uri(self._uri)
        return SubTreeFileSystem(path, filesystem)

    @cached_property
    def _open(self) -> dict[str, NativeFile]:
        return BoundedCache(self._files.open_input_file, 16)

"""Matrices that every task reads but that may be too large to hold in memory.

A small matrix is broadcast. A larger one is written once to the workspace and
sent to each machine as a file, which its tasks map into memory and read in
blocks of rows: tasks of one machine share the pages, and an executor that
joins later fetches the file by itself.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterator

import numpy as np
from pyspark import SparkFiles
from pyspark.sql import SparkSession

from vitrine.session import fresh_folder
from vitrine.sources.files import file_system

#: Bytes of float64 values that a task holds at once.
BLOCK_BYTES = 64 << 20


class SharedMatrix:
    """A float64 matrix that tasks read in blocks of at most ``block_bytes``, or of one row if rows are longer."""

    def __init__(self, spark: SparkSession, matrix: np.ndarray, block_bytes: int = BLOCK_BYTES):
        matrix = np.ascontiguousarray(matrix, dtype=np.float64)
        self.shape = matrix.shape
        self.block_rows = max(1, block_bytes // max(1, matrix.itemsize * matrix.shape[1]))
        self._whole, self._file = None, None
        if len(matrix) <= self.block_rows:
            self._whole = spark.sparkContext.broadcast(matrix)
            return
        self._file = f"matrix-{uuid.uuid4().hex}.npy"
        folder = fresh_folder(spark, "matrix")
        system, path = file_system(folder)
        system.create_dir(path, recursive=True)
        with system.open_output_stream(f"{path}/{self._file}") as out:
            np.lib.format.write_array_header_1_0(out, np.lib.format.header_data_from_array_1_0(matrix))
            for start in range(0, len(matrix), self.block_rows):
                out.write(matrix[start:start + self.block_rows].tobytes())
        spark.sparkContext.addFile(f"{folder}/{self._file}")

    def blocks(self) -> Iterator[tuple[int, np.ndarray]]:
        """Each block with the number of its first row; called in tasks."""
        if self._whole is not None:
            yield 0, self._whole.value
            return
        mapped = np.load(SparkFiles.get(self._file), mmap_mode="r")
        for start in range(0, len(mapped), self.block_rows):
            yield start, np.asarray(mapped[start:start + self.block_rows])

    def products(self, x: np.ndarray) -> np.ndarray:
        """``x @ matrix.T``, block by block."""
        return np.concatenate([x @ block.T for _, block in self.blocks()], axis=1)

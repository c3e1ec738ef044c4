"""Crash-safe appends to a plain folder of files, applied exactly once per commit ID."""

import posixpath
import time
import uuid
from collections import defaultdict
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from kerbflow import filesystem

COMPACTION_FILE_THRESHOLD = 16
_SMALL_FILE_BYTES = 32 * 1024 * 1024
_COMPLETE_MARKER = "_complete"


class FolderWriter:
    """Writes one run's output to a folder, optionally partitioned by the ``partition`` column.

    Spark writes to a hidden staging folder, and completed files are moved into place one by one. If
    a commit is already staged, only its remaining files are moved. The protocol does not rely on
    directory renames, and a run only deletes files it wrote itself.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        file_format: str,
        partition: str | None = None,
    ):
        self._spark, self._folder = spark, folder
        self._format = file_format
        self._partition = partition
        self._last_staging: str | None = None
        self._small_files: dict[str, list[str]] = defaultdict(list)

    def append(
        self, df: DataFrame, commit_id: str | None = None, in_order: bool = False
    ) -> set[str]:
        """Append ``df`` unless already committed, and return the commit's partition subfolders.

        As with streaming micro-batches, only a run's latest commit can be replayed. ``in_order``
        gives files strictly increasing modification times, since streams read them in that order.
        """
        spark, attempt_id = self._spark, uuid.uuid4().hex
        staging_dir = f"{self._folder}/_commits/{commit_id or attempt_id}"
        prior_attempts = [
            f"{staging_dir}/{name}"
            for name in filesystem.list_subfolders(spark, staging_dir)
        ]
        attempt_dir = next(
            (
                path
                for path in prior_attempts
                if filesystem.exists(spark, f"{path}/{_COMPLETE_MARKER}")
            ),
            None,
        )
        if is_replay := attempt_dir is not None:
            # A replayed micro-batch must still be executed to rebuild the stream's state.
            df.write.format("noop").mode("append").save()
        else:
            attempt_dir = f"{staging_dir}/{attempt_id}"
            df.write.save(attempt_dir, self._format, partitionBy=self._partition)
            filesystem.write_bytes(spark, f"{attempt_dir}/{_COMPLETE_MARKER}", b"")

        partitions = set(filesystem.list_subfolders(spark, attempt_dir))
        mtime_ms = 0
        for name, size in filesystem.list_data_files(spark, attempt_dir).items():
            subfolder, file_name = posixpath.split(name)
            target_path = posixpath.join(
                subfolder, f"{commit_id or attempt_id}-{file_name}"
            )
            if in_order:
                mtime_ms = max(mtime_ms + 1, time.time_ns() // 1_000_000)
                filesystem.set_modification_time(
                    spark, f"{attempt_dir}/{name}", mtime_ms
                )
            filesystem.move_file(
                spark, f"{attempt_dir}/{name}", f"{self._folder}/{target_path}"
            )
            if size < _SMALL_FILE_BYTES and not is_replay:
                self._small_files[subfolder].append(target_path)

        if commit_id is None:
            filesystem.remove(spark, staging_dir)
        elif not prior_attempts:
            if self._last_staging:
                filesystem.remove(spark, self._last_staging)
            self._last_staging = staging_dir
        return partitions

    def merge_small_files(
        self, combine_files: Callable[[list[str]], DataFrame]
    ) -> None:
        """Compact this run's small files into one file in each partition that hit the threshold."""
        spark = self._spark
        for subfolder, names in self._small_files.items():
            if len(names) < COMPACTION_FILE_THRESHOLD:
                continue
            staging_dir = f"{self._folder}/_merges/{uuid.uuid4().hex}"
            combined = combine_files([f"{self._folder}/{name}" for name in names])
            combined.repartition(1).write.save(f"{staging_dir}/new", self._format)
            [(compacted_file, size)] = filesystem.list_data_files(
                spark, f"{staging_dir}/new"
            ).items()
            for name in names:
                filesystem.move_file(
                    spark, f"{self._folder}/{name}", f"{staging_dir}/old/{name}"
                )
            target_path = posixpath.join(subfolder, compacted_file)
            filesystem.move_file(
                spark,
                f"{staging_dir}/new/{compacted_file}",
                f"{self._folder}/{target_path}",
            )
            filesystem.remove(spark, staging_dir)
            names[:] = [target_path] if size < _SMALL_FILE_BYTES else []

    def set_aside(self) -> dict[str, str]:
        """Map the staged path of each file moved by an incomplete compaction to its original."""
        original_paths = {}
        for merge_id in filesystem.list_subfolders(
            self._spark, f"{self._folder}/_merges"
        ):
            staging_dir = f"{self._folder}/_merges/{merge_id}"
            if filesystem.list_data_files(self._spark, f"{staging_dir}/new"):
                for name in filesystem.list_data_files(
                    self._spark, f"{staging_dir}/old"
                ):
                    original_paths[f"{staging_dir}/old/{name}"] = (
                        f"{self._folder}/{name}"
                    )
        return original_paths

    def undo_unfinished_merge(self) -> None:
        """Roll back a compaction interrupted by a crash, restoring the original files."""
        for staged_path, original_path in self.set_aside().items():
            filesystem.move_file(self._spark, staged_path, original_path)

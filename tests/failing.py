"""Fault injection helpers that interrupt a job around its commit points."""

from unittest.mock import patch

from tacticmap.filesystem import FileSystem


def fail_on_commit(table_name: str):
    """Return a patch that fails the table's commit after its rows have been written."""
    return fail_before_publish(f"/{table_name}/manifests/")


def fail_before_publish(path_fragment: str):
    """Return a patch that raises before publishing to any path containing ``path_fragment``."""
    original_publish = FileSystem.publish

    def publish_or_fail(fs, source, target):
        if path_fragment in target:
            raise InterruptedError("stopped before the commit")
        original_publish(fs, source, target)

    return patch.object(FileSystem, "publish", publish_or_fail)


def fail_after_batch(job):
    """Return a patch that raises after a micro-batch is written but before Spark commits it."""
    original_write_batch = job.write_batch

    def write_then_fail(batch, load):
        original_write_batch(batch, load)
        raise InterruptedError("stopped after the batch")

    return patch.object(job, "write_batch", write_then_fail)

"""Test helper for simulating an interrupted streaming query."""


def delete_last_commit(checkpoint_dir):
    """Delete the latest commit log entry to simulate a stop after a batch is written but before it is committed."""
    last_batch_id = max(
        int(path.name) for path in (checkpoint_dir / "commits").glob("[0-9]*")
    )
    for name in (str(last_batch_id), f".{last_batch_id}.crc"):
        (checkpoint_dir / "commits" / name).unlink(missing_ok=True)

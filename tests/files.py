"""Helper for checking that stored files were not modified."""

from pathlib import Path


def snapshot(directory: Path) -> dict[Path, int]:
    """Map every file under `directory` to its modification time."""
    mtimes = {
        path: path.stat().st_mtime_ns for path in directory.rglob("*") if path.is_file()
    }
    assert mtimes, f"{directory} is empty"
    return mtimes

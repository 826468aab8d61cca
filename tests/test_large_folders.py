"""Tests for scanning large directories. The files are synthetic."""

import tracemalloc

import pyarrow as pa

from jamflow.sources.overlooked import _read_ignored_batches


def test_ignored_file_scan_does_not_hold_full_listing_in_memory(tmp_path):
    (month_dir := tmp_path / "01").mkdir()
    for i in range(5_000):
        (month_dir / f"{i}.json").write_text("{}")
    (month_dir / "_hidden.json").write_text("{}")
    (month_dir / "empty.json").touch()
    (month_dir / "broken.json").symlink_to(tmp_path / "gone")
    location_batch = pa.record_batch(
        {"uri": [tmp_path.as_uri()], "root": ["2024"], "below": [""]}
    )

    def list_ignored_files():
        return sorted(
            batch["file_path"][0].as_py()
            for batch in _read_ignored_batches([location_batch])
        )

    assert list_ignored_files() == ["2024/01/_hidden.json", "2024/01/empty.json"]
    tracemalloc.start()
    try:
        list_ignored_files()
        _, peak_bytes = tracemalloc.get_traced_memory()
    finally:
        tracemalloc.stop()
    # Reading a file needs a 256 kB buffer; the full directory listing would need 480 kB.
    assert peak_bytes < 300_000

"""Report files taken in from a landing folder by successive runs."""

from __future__ import annotations

import os
import tempfile

from sunfleet.operators.catalog import MAX_UPLOAD_BYTES
from sunfleet.streaming import landing


def put(folder, upload_id, name, content):
    os.makedirs(f"{folder}/{upload_id}")
    with open(f"{folder}/{upload_id}/{name}", "wb") as out:
        out.write(content)


def test_every_file_is_taken_in_once(spark):
    root = tempfile.mkdtemp(prefix="sunfleet-landing-")
    folder, store, checkpoint = f"{root}/in", f"{root}/store", f"{root}/checkpoint"
    # Made-up files standing in for uploaded reports.
    put(folder, 1, "may report+1%.pdf", b"first")
    put(folder, 2, "empty.PDF", b"")
    put(folder, 3, "big.pdf", b"x" * (MAX_UPLOAD_BYTES + 1))
    put(folder, 4, "notes.txt", b"text")
    landing.take_in_reports(spark, folder, store, checkpoint)
    landing.take_in_reports(spark, folder, store, checkpoint)  # nothing new
    assert landing.landed_files(spark, store).count() == 4

    put(folder, 5, "may report+1%.pdf", b"second one")
    put(folder, 6, "empty.PDF", b"")
    landing.take_in_reports(spark, folder, store, checkpoint)
    files = landing.landed_files(spark, store).collect()
    by_run = {f.upload_id: f.run for f in files}
    assert len(files) == 6 and by_run[1] == by_run[3] == by_run[4] != by_run[5]
    assert {f.upload_id: f.status for f in files if f.status != "accepted"} == {3: "too_large", 4: "bad_type"}
    assert {f.upload_id: f.content and bytes(f.content) for f in files} == {
        1: b"first", 2: b"", 3: None, 4: None, 5: b"second one", 6: b""}
    assert sorted(landing.current_reports(spark, store).collect()) == [
        ("empty.PDF", 6, 0, 2), ("may report+1%.pdf", 5, 10, 2)]

"""Cycles, streams and merges end to end, in fresh temporary folders."""

from __future__ import annotations

import datetime as dt
import os
from collections import Counter

from farelens.plans import captures as pc
from farelens.streaming import ingest as st


def _bag(df):
    return Counter(tuple(r) for r in df.collect())


def capture_outputs_for(spark, files):
    offers, _ = pc.capture_outputs(pc.parse_inbox(pc.cs.scan_captures(files, pc.INBOX)))
    return _bag(offers)


def test_stream_equals_batch_across_restart(spark, data_root, tmp_path):
    tables = os.path.join(data_root, "sf0.001")
    rows = spark.read.parquet(f"{tables}/capture_files.parquet").collect()
    inbox = tmp_path / "inbox"
    inbox.mkdir()
    ordered = sorted(rows, key=lambda r: r.modification_time)
    half = len(ordered) // 2

    def land(part):
        for r in part:
            name = r.path[len(pc.INBOX):]
            target = inbox / name
            target.parent.mkdir(parents=True, exist_ok=True)
            target.write_bytes(bytes(r.content))
            stamp = r.modification_time.timestamp()
            os.utime(target, (stamp, stamp))

    paths = st.StreamPaths(str(tmp_path / "out"), str(tmp_path / "checkpoint"))
    land(ordered[:half])
    st.ingest_once(spark, str(inbox), paths, max_files=9)
    # Drop the last commit marker: the stream now looks as if it stopped after
    # writing its last micro-batch but before committing it, so the restart
    # replays that batch, which must overwrite rather than duplicate its rows.
    commits = sorted((tmp_path / "checkpoint" / "commits").glob("[0-9]*"), key=lambda p: int(p.name))
    commits[-1].unlink()
    crc = commits[-1].with_name(f".{commits[-1].name}.crc")
    if crc.exists():
        crc.unlink()
    land(ordered[half:])
    st.ingest_once(spark, str(inbox), paths, max_files=9)
    batch = spark.read.format("binaryFile").option("pathGlobFilter", "*.pdf").load(str(inbox))
    batch = batch.withColumnRenamed("modificationTime", "modification_time")
    offers, errors = pc.capture_outputs(pc.parse_inbox(batch))
    assert _bag(st.read_offers(spark, paths)) == _bag(offers)
    assert _bag(st.read_errors(spark, paths).drop("in_both")) == _bag(errors.drop("in_both"))


def test_python_decoder_matches_native_decoding(spark, data_root):
    tables = os.path.join(data_root, "sf0.001")
    files = spark.read.parquet(f"{tables}/capture_files.parquet")

    def decode(blob: bytes) -> list[str]:
        return blob.decode("utf-8").split("\x0c")

    native, _ = pc.capture_outputs(pc.parse_inbox(files))
    plugged, _ = pc.capture_outputs(pc.parse_inbox(files, decoder=decode))
    assert _bag(native) == _bag(plugged)
    bad = pc.cs.extract_pages(files, decode).where("NOT decoded").select("decode_error").distinct().collect()
    assert all(r.decode_error == "empty file" or r.decode_error.startswith("UnicodeDecodeError") for r in bad)


def test_second_pull_with_new_state_lands_nothing(spark, data_root, tmp_path):
    from farelens.plans import remote

    tables = os.path.join(data_root, "sf0.01")
    listing = spark.read.parquet(f"{tables}/drive_listing.parquet")
    seen = spark.read.parquet(f"{tables}/fetched_ids.parquet")
    first = remote.pull(spark, listing, seen, str(tmp_path / "first"))
    assert first.new > 0 and first.landed.count() > 0
    state = remote.read_seen_ids(spark, first.state_path)
    assert state.count() == seen.select("file_id").distinct().count() + first.new
    second = remote.pull(spark, listing, state, str(tmp_path / "second"))
    assert second.new == 0 and second.landed.count() == 0
    assert remote.read_seen_ids(spark, str(tmp_path / "missing")).count() == 0


def _made_up_capture(name: str, content: bytes, year: int = 2025):
    return (f"{pc.INBOX}{name}", dt.datetime(year, 9, 1), len(content), bytearray(content))


def test_stream_reads_files_much_older_than_the_newest(spark, tmp_path):
    # An invented capture, dated 2001, that arrives after a recent one.
    page = ("09/08/2025, 13:13 Resultados\nIda sex., 5 de set. de 2025\nLATAM\nVoo 08:15 11:20 Direto\n"
            "Verificando preços e disponibilidade\nMax Milhas\nR$ 499,90\n")
    inbox = tmp_path / "inbox"
    inbox.mkdir()
    paths = st.StreamPaths(str(tmp_path / "out"), str(tmp_path / "checkpoint"))
    for name, year in (("grurec_1.pdf", 2025), ("grurec_2.pdf", 2001)):
        (inbox / name).write_text(page)
        stamp = dt.datetime(year, 9, 1).timestamp()
        os.utime(inbox / name, (stamp, stamp))
        st.ingest_once(spark, str(inbox), paths)
    assert st.read_offers(spark, paths).count() == 2

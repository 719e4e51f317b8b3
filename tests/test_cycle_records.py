"""What cycles and the stream record: outcomes, state, error flags and quarantine; all captures are made up for the test."""

from __future__ import annotations

import datetime as dt
import os

import pytest

from farelens.plans import captures as pc
from farelens.sources import history as hs
from farelens.sources.captures import CAPTURE_SCHEMA, read_capture_folder
from farelens.streaming import ingest as st

PAGE = ("09/08/2025, 13:13 Resultados\nIda sex., 5 de set. de 2025\nLATAM\nVoo 08:15 11:20 Direto\n"
        "Verificando preços e disponibilidade\nMax Milhas\nR$ 499,90\nKayak\nR$ 512,00\n")
BROKEN, BLOCKED = b"\xff\xfe", "Skyscanner Você é uma pessoa ou um robô?".encode()


def decode(content: bytes) -> list[str]:
    if content == b"locked":
        raise PermissionError("needs a password")
    return content.decode().split("\f")


@pytest.fixture
def store(tmp_path):
    return hs.HistoryStore(str(tmp_path / "store"))


def _files(spark, contents: dict[str, bytes]):
    rows = [(f"{pc.INBOX}{name}", dt.datetime(2025, 9, 1), len(x), bytearray(x)) for name, x in contents.items()]
    return spark.createDataFrame(rows, CAPTURE_SCHEMA)


def test_stream_quarantine_holds_each_broken_file_once(spark, tmp_path):
    inbox = tmp_path / "inbox"
    inbox.mkdir()
    paths = st.StreamPaths(str(tmp_path / "out"), str(tmp_path / "checkpoint"))

    def arrive(name: str, content: bytes, year: int) -> None:
        (inbox / name).write_bytes(content)
        os.utime(inbox / name, (dt.datetime(year, 9, 1).timestamp(),) * 2)

    for name, content in {"grurec_1.pdf": PAGE.encode(), "b 1.pdf": BROKEN, "c.pdf": b"", "d.pdf": b"locked"}.items():
        arrive(name, content, 2025)
    st.ingest_once(spark, str(inbox), paths, max_files=2, decoder=decode)
    # Without its last commit the stream looks as if it stopped inside its last micro-batch, and repeats it.
    last = max((tmp_path / "checkpoint" / "commits").glob("[0-9]*"), key=lambda p: int(p.name))
    last.unlink()
    last.with_name(f".{last.name}.crc").unlink(missing_ok=True)
    arrive("e.pdf", BROKEN, 2001)
    st.ingest_once(spark, str(inbox), paths, max_files=2, decoder=decode)
    found = {r.path.rsplit("/", 1)[-1]: r for r in st.read_quarantine(spark, paths).collect()}
    assert st.read_quarantine(spark, paths).count() == 4 and set(found) == {"b 1.pdf", "c.pdf", "d.pdf", "e.pdf"}
    assert found["c.pdf"].reason == "empty file" and found["d.pdf"].reason == "PermissionError: needs a password"
    assert found["b 1.pdf"].length == 2 and found["e.pdf"].modification_time.year == 2001
    assert st.read_offers(spark, paths).count() == 2


def test_folders_list_empty_files(spark, tmp_path):
    for name, content in {"a 1.pdf": b"x", "b+2.pdf": b"", "c.txt": b"", "é.pdf": b""}.items():
        (tmp_path / name).write_bytes(content)
    found = {r.path.rsplit("/", 1)[-1]: (r.length, bytes(r.content)) for r in read_capture_folder(spark, str(tmp_path)).collect()}
    assert found == {"a 1.pdf": (1, b"x"), "b+2.pdf": (0, b""), "é.pdf": (0, b"")}


def test_a_decoder_does_not_hold_all_captures(spark):
    # 500 MB of made-up captures in one task; each page tells the memory of the process that decodes it.
    def resident(content: bytes) -> list[str]:
        with open("/proc/self/statm") as sizes:
            return [str(int(sizes.read().split()[1]) * os.sysconf("SC_PAGE_SIZE") >> 20)]

    files = spark.range(5000, numPartitions=1).selectExpr("concat(id, '.pdf') AS path", "cast(repeat('x', 100000) AS binary) AS content")
    pages = pc.cs.extract_pages(files, resident)
    assert pages.selectExpr("max(int(pages[0]))").first()[0] < 700

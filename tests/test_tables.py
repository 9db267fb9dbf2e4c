"""Loading CSV folders and counting on full grids."""

import pytest
from creditlens.sources.tables import read_csv_catalog


def test_windows_text_survives(spark, tmp_path):
    # Made-up cells with the characters that break careless readers.
    cells = ["café – “naïve” €5", "  outer space ", "two\nlines, one cell", 'a "quoted" word', "back\\slash\\", ""]
    lines = [f'{i},"{c.replace(chr(34), chr(34) * 2)}"' for i, c in enumerate(cells)]
    (tmp_path / "notes.csv").write_bytes("\n".join(["id,note", *lines]).encode("cp1252"))
    for name in ("notes", "notes.csv"):
        df = read_csv_catalog(spark, str(tmp_path), [name], {"notes": "id int, note string"})["notes"]
        assert [r["note"] for r in df.orderBy("id").collect()] == [*cells[:-1], None]
    assert list(read_csv_catalog(spark, str(tmp_path))) == ["notes"]
    with pytest.raises(FileNotFoundError):
        read_csv_catalog(spark, str(tmp_path), ["other"])

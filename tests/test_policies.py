"""Source-level rules the library keeps: lineage is cut only with reliable
checkpoints or written tables, broadcasts are left to adaptive execution
or follow a count of the side's rows, and no row-at-a-time Python runs on the data."""

from __future__ import annotations

import pathlib
import re

import adlens

SOURCE = "\n".join(
    p.read_text() for p in pathlib.Path(adlens.__file__).parent.rglob("*.py")
)


def test_no_local_checkpoints():
    assert "localCheckpoint" not in SOURCE


def test_broadcast_hints_only_behind_the_size_check():
    hint = re.compile(r"F\.broadcast\(|\.hint\(\s*[\"']broadcast")
    checked = pathlib.Path(adlens.__file__).parent / "operators" / "joins.py"
    assert len(hint.findall(SOURCE)) == len(hint.findall(checked.read_text())) == 1


def test_no_row_at_a_time_python():
    assert not re.search(r"@F\.udf|F\.udf\(|\.rdd\.map\(|\.rdd\.flatMap\(|mapPartitions\(", SOURCE)

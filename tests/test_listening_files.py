"""Plays, artists and aliases from text files with mixed line ends, cut into small splits. The lines are made up."""

import os
import tempfile

import pytest

from playrec.plans.files import load_listening_files


@pytest.mark.parametrize("split_bytes", ["64", "1048576"])
def test_files_do_not_depend_on_their_splits(spark, split_bytes):
    folder = tempfile.mkdtemp(prefix="playrec-files-")
    artists = [f"{k}\tArtist {k}" for k in range(200)] + ["7\tRenamed", "no tab", "x\tbad id"]
    aliases = [f"{1000 + k}\t{k}" for k in range(100)] + ["1005\t6", "1005\t7", "bad\t1"]
    plays = ["1 1005 3", "1 1005 3", "2 8 1 ", "3 999 2", "broken", "", "4 5 6\r5 5 7"]
    for name, lines, end in (("plays", plays, "\r\n"), ("artists", artists, "\n"), ("aliases", aliases, "\r")):
        with open(os.path.join(folder, name), "w", newline="") as out:
            out.write(end.join(lines) + end)
    session = spark.newSession()
    session.conf.set("spark.sql.files.maxPartitionBytes", split_bytes)
    session.conf.set("spark.sql.files.openCostInBytes", "0")
    found = load_listening_files(session, *(os.path.join(folder, n) for n in ("plays", "artists", "aliases")))
    assert found.columns == ["user_id", "item_id", "raw_item_id", "rating", "name"]
    assert sorted(map(tuple, found.collect())) == [
        (1, 7, 1005, 3.0, "Renamed"),
        (1, 7, 1005, 3.0, "Renamed"),
        (2, 8, 8, 1.0, "Artist 8"),
        (3, 999, 999, 2.0, None),
        (4, 5, 5, 6.0, "Artist 5"),
        (5, 5, 5, 7.0, "Artist 5"),
    ]

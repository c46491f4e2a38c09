"""The comparison command on two hand-made extracts: NEW lacks the only road."""

import glob
import json

import compare_maps
from test_pbf import HEADER, STRINGS, blob, data_block, ld, v, zig


def test_command_exports_the_reports_of_two_extracts(spark, tmp_path, capsys):
    nodes = ld(1, v(zig(10)) + v(zig(1))) + ld(8, v(zig(10)) + v(zig(-20))) + ld(9, v(zig(30)) + v(zig(5)))
    paths = []
    for name, block in (("old", data_block()), ("new", STRINGS + ld(2, ld(2, nodes)))):
        paths.append(str(tmp_path / f"{name}.osm.pbf"))
        with open(paths[-1], "wb") as out:
            out.write(blob(b"OSMHeader", HEADER) + blob(b"OSMData", block))
    compare_maps.main(spark, [*paths, str(tmp_path / "out")])
    lines = [line.split("\t") for line in capsys.readouterr().out.splitlines() if "\t" in line]
    assert len(lines) == 12
    rows = {(report, folder.rsplit("/", 1)[1]): (n, folder) for report, n, folder in lines}
    assert {report for (report, _), (n, _) in rows.items() if n != "0 rows"} == {"deleted_roads"}
    files = glob.glob(f"{rows['deleted_roads', 'geojson'][1]}/part-*")
    features = [json.loads(line) for path in files for line in open(path)]
    assert [f["properties"]["id"] for f in features] == [20]

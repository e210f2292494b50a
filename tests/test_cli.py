"""The command line runs a build in steps on one stage folder."""

import os

from zipcontours.__main__ import main


def test_build_in_two_steps(spark, sf001, scratch, capsys):
    stages = os.path.join(scratch, "stages")
    assert main(["build", "--tables", sf001, "--stage-dir", stages, "--stop-after", "clustered"]) == 0
    assert "stopped after stage clustered" in capsys.readouterr().out
    assert main(["build", "--tables", sf001, "--stage-dir", stages]) == 0
    out = capsys.readouterr().out
    assert "zone\t" in out and "csv\t" in out
    assert sorted(os.listdir(stages)) == sorted(["assigned", "zone_tier", "cluster_points", "clustered", "hulls",
                                                 "boundaries", "export_csv", "export_geojson"])

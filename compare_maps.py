"""Compares two map extracts and exports the six change reports.

    spark-submit compare_maps.py old.osm.pbf new.osm.pbf /shared/output

The output folder must be on storage that all executors share.  Running the
command again with the same folder adds a newer version of each export.
"""

from __future__ import annotations

import argparse

from pyspark.sql import SparkSession

from mapdelta.plans.jobs import run_map_comparison
from mapdelta.sources import commit


def main(spark: SparkSession, arguments: list[str] | None = None) -> None:
    """Runs the comparison and prints, for each report, its rows and where its files are."""
    parser = argparse.ArgumentParser(description="Compare two map extracts and export what changed.")
    parser.add_argument("old", help="extract of the earlier date (.osm.pbf)")
    parser.add_argument("new", help="extract of the later date (.osm.pbf)")
    parser.add_argument("output", help="folder on shared storage for tables and exports")
    chosen = parser.parse_args(arguments)
    root = chosen.output.rstrip("/")
    manifest = run_map_comparison(spark, chosen.old, chosen.new, root)
    for row in manifest.collect():
        print(f"{row['report']}\t{row['rows']} rows\t{commit.current(spark, f'{root}/output', row['report'])}/{row['format']}")


if __name__ == "__main__":
    main(SparkSession.builder.appName("compare-maps").getOrCreate())

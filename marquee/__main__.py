"""The main run as a command: ``python -m marquee INPUT_DIR OUTPUT_DIR [REPORT ...]``.

INPUT_DIR holds the dataset's eight text files as delivered.  Without report
names, all standard reports are written.
"""

from __future__ import annotations

import argparse
from collections.abc import Sequence

from pyspark.sql import SparkSession

from marquee.jobs import STANDARD_RUN
from marquee.plans.reports import delivered_dataset_run, standard_reports


def main(arguments: Sequence[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="marquee", description="Load, profile and analyse the catalogue, and export each report as CSV.")
    parser.add_argument("input_dir", help="folder with title.basics.tsv and the other delivered files")
    parser.add_argument("output_dir", help="folder for tables, profile and reports; earlier ones are replaced")
    parser.add_argument("reports", nargs="*", help="names of the reports to write (default: all)")
    parser.add_argument("--person", default=STANDARD_RUN.subject_name, help="whom the actor-centred reports follow")
    parser.add_argument("--year", type=int, default=None, help="year from which recent titles count back (default: this year)")
    chosen = parser.parse_args(arguments)
    spark = SparkSession.builder.appName("marquee").getOrCreate()
    reports = standard_reports(chosen.person, chosen.year)
    delivered_dataset_run(spark, chosen.input_dir, chosen.output_dir, reports, chosen.reports or None).show(100, truncate=False)


if __name__ == "__main__":
    main()

"""Command line: ``python -m taxaflow <job> <input> <output> [options]``."""

from __future__ import annotations

import argparse

from taxaflow.plans import jobs, release
from taxaflow.session import build_session

JOBS = {
    "rollup": lambda s, a: jobs.sample_rollup(s, a.input, a.output, a.format),
    "rollup-files": lambda s, a: jobs.sample_rollup_from_files(s, a.input, a.lookups, a.output, a.format),
    "harvest": lambda s, a: jobs.study_harvest_files(s, a.input, a.output, a.study),
    "portals": lambda s, a: jobs.portal_rollups(s, a.input, a.output, a.format),
    "publish": lambda s, a: release.publish_portals(s, a.input, a.output),
    "annotations": lambda s, a: jobs.annotation_files(s, a.input, a.output, a.format),
    "links": lambda s, a: jobs.analysis_links(s, a.input, a.output, a.last_only),
    "search-index": lambda s, a: jobs.search_index_files(s, a.input, a.output, a.index),
    "warehouse": lambda s, a: jobs.warehouse_tables(s, a.input, a.output, a.format),
}


def main(argv=None) -> None:
    parser = argparse.ArgumentParser(prog="taxaflow")
    parser.add_argument("job", choices=sorted(JOBS))
    parser.add_argument("input", help="table folder, or a file glob for 'annotations' and 'rollup-files'")
    parser.add_argument("output", help="output folder (replaced; 'publish' adds a release)")
    parser.add_argument("--format", default="parquet", help="table format for table outputs")
    parser.add_argument("--study", default=None, help="harvest only this study id")
    parser.add_argument("--lookups", default=None,
                        help="rollup-files: table folder with taxon_xml, common_names, portal_overrides")
    parser.add_argument("--index", default="data_portal", help="search index base name")
    parser.add_argument("--last-only", action="store_true",
                        help="analysis links: keep only the last assembly of each kind")
    parser.add_argument("--master", default=None, help="Spark master (default: from spark-submit)")
    args = parser.parse_args(argv)
    spark = build_session(master=args.master)
    JOBS[args.job](spark, args)
    spark.stop()


if __name__ == "__main__":
    main()

"""Command-line entry point for the corpus jobs: ``python -m ledgerhound.llm --help``."""

import sys

from ledgerhound.cli import main
from ledgerhound.llm import jobs

JOBS = (
    jobs.page_texts,
    jobs.document_languages,
    jobs.quality_rules,
    jobs.license_labels,
    jobs.simhash_groups,
    jobs.repeated_spans,
    jobs.benchmark_contamination,
    jobs.source_mixture,
)

if __name__ == "__main__":
    sys.exit(
        main(
            jobs={job.__name__: job for job in JOBS},
            purpose="Prepare text for training language models.",
        )
    )

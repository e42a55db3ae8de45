"""CLI entry point for the corpus jobs: `python -m touchline.llm <job> <data_dir> [options]`."""

import sys
from collections.abc import Sequence

from touchline import cli
from touchline.llm import jobs

JOBS = (
    jobs.score_quality,
    jobs.quality_rules,
    jobs.score_toxicity,
    jobs.score_likelihood,
    jobs.near_duplicate_classes,
    jobs.find_secrets,
    jobs.bpe_round_trip,
    jobs.pack_documents,
    jobs.store_tokens,
    jobs.nearest_vectors,
)


def main(argv: Sequence[str] | None = None) -> int:
    """Run one corpus job and show the first rows of its result."""
    return cli.main(
        argv, {job.__name__: job for job in JOBS}, "Prepare a training corpus."
    )


if __name__ == "__main__":
    sys.exit(main())

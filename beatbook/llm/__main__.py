"""Command-line interface for the corpus jobs: ``python -m beatbook.llm COMMAND``."""

from collections.abc import Sequence

from beatbook.core.commands import CommandLine, run_command
from beatbook.llm import jobs

JOBS = {
    "train-extraction": jobs.train_extraction,
    "extract-pages": jobs.extract_pages,
    "train-languages": jobs.train_languages,
    "keep-languages": jobs.keep_languages,
    "drop-near-duplicates": jobs.drop_near_duplicates,
    "group-by-edits": jobs.group_by_edits,
    "remove-repeats": jobs.remove_repeats,
    "mix-sources": jobs.mix_sources,
    "count-tokens": jobs.count_tokens,
    "pack-sequences": jobs.pack_sequences,
    "format-chats": jobs.format_chats,
    "find-nearest": jobs.find_nearest,
}


def main(argv: Sequence[str] | None = None) -> None:
    """Run one corpus job."""
    cli = CommandLine(
        "python -m beatbook.llm", "Training data for language models, on Spark."
    )
    for name, job in JOBS.items():
        cli.add_job(name, job)
    run_command(
        cli.parser,
        argv,
        lambda spark, command, options: JOBS[command](spark, **options),
    )


if __name__ == "__main__":
    main()

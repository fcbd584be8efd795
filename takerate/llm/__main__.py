"""Run a named operator on a source, e.g. ``python -m takerate.llm page_texts /data/crawl``."""

from __future__ import annotations

from collections.abc import Sequence

from takerate import cli
from takerate.llm import queries

COMMANDS = (
    queries.page_texts,
    queries.chat_transcripts,
    queries.predicted_languages,
    queries.language_model_scores,
    queries.near_duplicate_groups,
    queries.nearest_embeddings,
    queries.benchmark_overlap,
    queries.secret_findings,
    queries.personal_data_findings,
    queries.packed_pieces,
)


def main(argv: Sequence[str] | None = None) -> None:
    commands_by_name = {command.__name__: command for command in COMMANDS}
    cli.run(cli.build_parser("takerate.llm", commands_by_name, streams={}), argv)


if __name__ == "__main__":
    main()

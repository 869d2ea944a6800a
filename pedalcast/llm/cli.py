"""Command-line interface for the corpus queries: `python -m pedalcast.llm JOB --data-dir ...`."""

from collections.abc import Sequence

from pedalcast import llm
from pedalcast.cli import build_parser, run_job
from pedalcast.llm import queries

JOBS = (
    queries.url_filtering,
    queries.quality_classifier,
    queries.exact_dedup,
    queries.document_fingerprints,
    queries.simhash_near_dedup,
    queries.line_dedup,
    queries.suffix_array_dedup,
    queries.source_mixing,
    queries.balanced_sharding,
    queries.best_fit_packing,
    queries.training_sequences,
    queries.bpe_encoding,
    queries.bpe_round_trip,
    queries.conversation_repair,
    queries.embedding_whitening,
)
OPTIONS = {
    "data_dir": {
        "help": "folder with the Parquet tables that the job reads, such as documents.parquet"
    },
    "tokenizer_dir": {
        "help": f"folder with {queries.TOKENIZER_FILE_NAME} (default: the environment variable TOKENIZER_DIR)"
    },
    "vocabulary_file": {
        "help": "weighted terms of unwanted addresses (default: url_terms.txt in this package)"
    },
}


def main(argv: Sequence[str] | None = None) -> None:
    run_job(build_parser(JOBS, OPTIONS, llm).parse_args(argv))

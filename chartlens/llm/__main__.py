"""Run a corpus job from the command line: ``python -m chartlens.llm substring_dedup DATA_DIR --save OUT``."""

from chartlens.cli import main
from chartlens.llm import queries

_JOBS = (
    queries.language_model_scores,
    queries.benchmark_contamination,
    queries.quality_scores,
    queries.substring_dedup,
    queries.host_quality_rules,
    queries.secret_findings,
    queries.personal_data,
    queries.warc_round_trip,
    queries.jaccard_join,
    queries.packed_sequences,
    queries.packed_conversations,
    queries.conversation_trie,
    queries.phrase_collocations,
    queries.suffix_array_dedup,
)

if __name__ == "__main__":
    main(jobs={job.__name__: job for job in _JOBS})

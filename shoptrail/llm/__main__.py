"""Entry point for ``python -m shoptrail.llm JOB``, which exposes the training-data operators as subcommands."""

from shoptrail.cli import main
from shoptrail.llm.chat import formatted_conversations
from shoptrail.llm.decontamination import benchmark_leaks
from shoptrail.llm.jaccard import near_duplicate_classes
from shoptrail.llm.licenses import license_labels
from shoptrail.llm.packing import packed_sequences, packing_plan
from shoptrail.llm.quality import quality_scores
from shoptrail.llm.search import similar_documents
from shoptrail.llm.secret_scan import secret_findings
from shoptrail.llm.tokens import token_counts
from shoptrail.llm.toxicity import toxicity_scores

JOBS = (
    token_counts,
    secret_findings,
    similar_documents,
    license_labels,
    toxicity_scores,
    benchmark_leaks,
    formatted_conversations,
    quality_scores,
    near_duplicate_classes,
    packing_plan,
    packed_sequences,
)

if __name__ == "__main__":
    main(jobs=JOBS)

"""Entry points for all corpus jobs. Each takes ``(spark, data_dir)`` and returns a DataFrame."""

from aerolag.llm.backoff import language_model_scores
from aerolag.llm.cap_filters import embedding_near_duplicates
from aerolag.llm.exact_dedup import exact_copies
from aerolag.llm.importance import quality_resampling
from aerolag.llm.jaccard import near_copies
from aerolag.llm.main_text import page_main_text
from aerolag.llm.mixing import source_mix
from aerolag.llm.packing import packed_documents
from aerolag.llm.token_counts import document_token_counts
from aerolag.llm.toxicity import toxicity_scores

__all__ = [
    "document_token_counts",
    "embedding_near_duplicates",
    "exact_copies",
    "language_model_scores",
    "near_copies",
    "packed_documents",
    "page_main_text",
    "quality_resampling",
    "source_mix",
    "toxicity_scores",
]

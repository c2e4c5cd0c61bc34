"""Prepare a text corpus for training language models: extract, filter, deduplicate and tokenise.

Operators take a DataFrame with ``doc_id`` and ``text``, or with ``page_id``, ``url`` and ``html``.
``basinframe.llm.jobs`` applies each of them to the tables in a data directory. Nothing else in the
library depends on this package.
"""

from basinframe.llm.bpe import bpe_decode, bpe_encode, bpe_encode_and_decode
from basinframe.llm.decontamination import (
    Overlap,
    drop_contaminated,
    find_contamination,
)
from basinframe.llm.language import Profiles, identify_languages, train_language_model
from basinframe.llm.quality import (
    QualityRules,
    boilerplate_lines,
    filter_quality,
    judge_quality,
)
from basinframe.llm.secret_scan import find_secrets, redact_secrets
from basinframe.llm.simhash import SimHash, drop_near_duplicates, near_duplicate_groups
from basinframe.llm.token_counts import (
    length_histogram,
    length_quantiles,
    truncated_totals,
)
from basinframe.llm.token_shards import (
    read_token_range,
    read_token_shards,
    write_token_shards,
)
from basinframe.llm.url_filter import UrlRule, judge_urls, label_urls, train_url_model
from basinframe.llm.wrappers import Induction, extract_main_text

__all__ = [
    "Induction",
    "Overlap",
    "Profiles",
    "QualityRules",
    "SimHash",
    "UrlRule",
    "boilerplate_lines",
    "bpe_decode",
    "bpe_encode",
    "bpe_encode_and_decode",
    "drop_contaminated",
    "drop_near_duplicates",
    "extract_main_text",
    "filter_quality",
    "find_contamination",
    "find_secrets",
    "identify_languages",
    "judge_quality",
    "judge_urls",
    "label_urls",
    "length_histogram",
    "length_quantiles",
    "near_duplicate_groups",
    "read_token_range",
    "read_token_shards",
    "redact_secrets",
    "train_language_model",
    "train_url_model",
    "truncated_totals",
    "write_token_shards",
]

"""Readers for the review feed and the onboarding log."""

from starling.sources.reviews import (
    REVIEW_COLUMNS,
    REVIEW_SCHEMA,
    read_reviews,
    read_reviews_csv,
)
from starling.sources.onboarding import ANSWER_SCHEMA, PROMPT_SCHEMA, read_answers, read_prompts

__all__ = [
    "REVIEW_COLUMNS",
    "REVIEW_SCHEMA",
    "read_reviews",
    "read_reviews_csv",
    "PROMPT_SCHEMA",
    "ANSWER_SCHEMA",
    "read_prompts",
    "read_answers",
]

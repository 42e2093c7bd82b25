"""Batch job that answers questions by retrieval strategy and persists their sources."""

from pyspark.sql import DataFrame

from postroom.models import offline
from postroom.models.inference import TextModel
from postroom.operators.answers import (
    PROMPT_CHARACTERS,
    answer_from_sources,
    find_sources,
)
from postroom.schemas import VECTOR_WIDTH
from postroom.session import apply_default_conf
from postroom.sources.folders import materialize
from postroom.sources.store import Store

# Prompt lengths can vary by 1000x, so limit the Arrow batches sent to Python workers by bytes as well as row count.
_PROMPT_BATCHES = {"spark.sql.execution.arrow.maxBytesPerBatch": str(4 << 20)}


def answer_by_strategy(
    questions: DataFrame,
    turns: DataFrame,
    store: Store,
    model: TextModel = offline.answer,
    vector_width: int = VECTOR_WIDTH,
    budget: int = PROMPT_CHARACTERS,
) -> DataFrame:
    """Return one answer per question, and append all of its ranked sources to `store.answer_sources`.

    A filter can match a whole mailbox, so sources are stored as rows keyed by question ID, not as an array per answer.
    The answers are materialized so that reading them again does not rerun inference.
    """
    batch = store.answer_sources.append(
        find_sources(questions, store.index.read(), vector_width)
    )
    answers = answer_from_sources(
        questions, store.answer_sources.read_batch(batch), turns, model, budget
    )
    with apply_default_conf(questions.sparkSession, _PROMPT_BATCHES):
        return materialize(answers, "answers")

"""Scoring rows as they arrive with a saved model."""

from __future__ import annotations

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from tablework.ml.text import score
from tablework.streaming.sinks import start_batches, store_batch, stream_name


def stream_scores(rows: DataFrame, model_path: str, key: str, table: str, checkpoint: str, available_now: bool = True) -> StreamingQuery:
    """Append the scores of each micro-batch to ``table``, once; the model is loaded from ``model_path`` and stays as it is."""
    model = PipelineModel.load(model_path)

    def load(batch: DataFrame, batch_id: int) -> None:
        store_batch(score(model, batch, key), table, stream_name(checkpoint), batch_id)

    return start_batches(rows, load, checkpoint, "append", available_now, (table,))

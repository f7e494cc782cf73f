"""Shared classifier utilities: bounded sampling of labelled texts and an L-BFGS optimiser."""

from collections import deque
from collections.abc import Callable

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from daybook.workspace import stage

Objective = Callable[[np.ndarray], tuple[float, np.ndarray]]


def labelled_sample(
    docs: DataFrame, labels: DataFrame, max_examples: int, max_bytes: int
) -> DataFrame:
    """Sample untruncated ``(text, label)`` rows, up to ``max_examples`` and ``max_bytes`` in total.

    ``labels`` holds ``doc_id`` and ``label``. Rows with a null id or a label other than 0 or 1 are
    ignored, and 1 takes precedence if an id has both. Examples are deduplicated to avoid
    overfitting to frequently copied texts. ``draw`` is a deterministic pseudo-random sort key.

    The ids are sampled first and broadcast, so the corpus is scanned once and never shuffled.
    """
    sampled_labels = (
        labels.filter(F.col("doc_id").isNotNull() & F.col("label").isin(0, 1))
        .groupBy("doc_id")
        .agg(F.max("label").cast("int").alias("label"))
        .orderBy(F.xxhash64("doc_id"))
        .limit(max_examples)
    )
    examples = (
        docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
        .join(F.broadcast(sampled_labels), "doc_id")
        .select("text", "label")
        .distinct()
        .withColumns(
            {"draw": F.xxhash64("text", "label"), "size": F.octet_length("text")}
        )
        .filter(F.col("size") <= max_bytes)
    )
    sample = stage(examples)
    sizes = sample.select("draw", "size").orderBy("draw").limit(max_examples).toArrow()
    draws_within_budget = (
        sizes["draw"].to_numpy()[np.cumsum(sizes["size"]) <= max_bytes].tolist()
    )
    return sample.filter(
        F.col("draw") <= max(draws_within_budget, default=None)
    ).select("draw", "text", "label")


def minimise(
    objective: Objective, initial_params: np.ndarray, steps: int
) -> np.ndarray:
    """Minimise ``objective``, which returns a loss and its gradient, using L-BFGS."""
    params = initial_params
    loss, gradient = objective(params)
    history: deque[tuple[np.ndarray, np.ndarray]] = deque(maxlen=10)
    for _ in range(steps):
        step = -_apply_inverse_hessian(gradient, history)
        for _ in range(30):
            new_loss, new_gradient = objective(params + step)
            if new_loss <= loss + 1e-4 * (gradient @ step):
                break
            step = step / 2
        if not loss - new_loss > 1e-9 * abs(loss):
            break
        if step @ (new_gradient - gradient) > 0:
            history.append((step, new_gradient - gradient))
        params = params + step
        loss = new_loss
        gradient = new_gradient
    return params


def _apply_inverse_hessian(
    gradient: np.ndarray, history: deque[tuple[np.ndarray, np.ndarray]]
) -> np.ndarray:
    if not history:
        return gradient / max(np.linalg.norm(gradient), 1.0)
    direction, alphas = gradient.copy(), []
    for step, grad_delta in reversed(history):
        alphas.append((step @ direction) / (step @ grad_delta))
        direction -= alphas[-1] * grad_delta
    step, grad_delta = history[-1]
    direction *= (step @ grad_delta) / (grad_delta @ grad_delta)
    for (step, grad_delta), alpha in zip(history, reversed(alphas)):
        direction += (alpha - (grad_delta @ direction) / (step @ grad_delta)) * step
    return direction


def log_loss(logits: np.ndarray, labels: np.ndarray) -> float:
    """Return the summed binary cross-entropy for 0/1 labels."""
    return float(np.sum(np.logaddexp(0, logits) - labels * logits))

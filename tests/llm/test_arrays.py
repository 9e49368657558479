"""Tests that tasks processing Arrow batches release unused worker memory."""

import pyarrow as pa

from modelkeel.llm.arrays import releasing_memory


def test_releases_both_memory_pools_before_and_after_task_and_restores_default(
    monkeypatch,
):
    default_backend = pa.default_memory_pool().backend_name
    original_set_pool = pa.set_memory_pool
    events = []
    monkeypatch.setattr(
        pa,
        "set_memory_pool",
        lambda pool: events.append(pool.backend_name) or original_set_pool(pool),
    )
    for batch in releasing_memory(iter)(["first", "second"]):
        events.append(batch)
    assert events == [
        "system",
        default_backend,
        "first",
        "second",
        "system",
        default_backend,
    ]
    assert pa.default_memory_pool().backend_name == default_backend

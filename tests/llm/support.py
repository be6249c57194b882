"""Synthetic text generation and reference implementations shared by the operator tests."""

import random
from collections.abc import Iterable

import duckdb
import pyarrow as pa


def words(count: int, seed: int) -> list[str]:
    rng = random.Random(seed)
    return [
        "".join(rng.choices("abcdefghijklmnopqrstuvwxyz", k=rng.randint(3, 8)))
        for _ in range(count)
    ]


def reference_components(
    nodes: Iterable[int], edges: Iterable[tuple[int, int]]
) -> dict[int, int]:
    components = {node: {node} for node in nodes}
    for src, dst in edges:
        if components[src] is not components[dst]:
            merged = components[src] | components[dst]
            components.update(dict.fromkeys(merged, merged))
    return {node: min(component) for node, component in components.items()}


def run_duckdb_query(data_dir: str, table: str, query: str) -> pa.Table:
    connection = duckdb.connect()
    connection.read_parquet(f"{data_dir}/{table}.parquet").create_view(table)
    return pa.table(connection.sql(query))

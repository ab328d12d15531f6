"""Build skewed test tables where about a third of the rows duplicate one row and some cells hold edge-case values."""

from __future__ import annotations

import numpy as np
import pyarrow as pa

GROWING_TABLES = "koi_catalog toi_catalog k2_catalog landed_files training_signals uploaded_signals prediction_log".split()
FIXED_TABLES = ["saved_features", "saved_trees", "train_configs"]

# Synthetic test values.
EDGE_VALUES = {
    pa.float64(): [None, np.nan, np.inf, -np.inf, -0.0, -1e-10, 0.5, -99.0],
    pa.string(): [
        "",
        " ",
        "Unknown",
        "NULL",
        "'`\\\"",
        "a\r\nb",
        "1e999",
        "\U0001f680",
    ],
}


def make_skewed_table(table: pa.Table) -> pa.Table:
    """Return a skewed table with sparse, signed IDs. Rows that shared an ID (the first column) remain duplicates."""
    rng = np.random.default_rng(15)
    ids, first_indices, inverse_indices = np.unique(
        table[0].to_numpy(), return_index=True, return_inverse=True
    )
    distinct = table.take(first_indices)
    source_indices = np.where(rng.random(len(ids)) < 1 / 3, 7, np.arange(len(ids)))
    columns = {table.column_names[0]: (ids - ids[len(ids) // 2]) * 2**40}
    for field in list(table.schema)[1:]:
        values = distinct[field.name].to_pylist()
        if (
            edge_values := EDGE_VALUES.get(field.type)
        ) and field.name != "dataset_source":
            for row in np.flatnonzero(rng.random(len(ids)) < 0.02):
                values[row] = edge_values[rng.integers(len(edge_values))]
        columns[field.name] = pa.array(values, field.type).take(source_indices)
    return pa.table(columns).take(inverse_indices)

"""Whole groups out of sorted Arrow batches, one at a time."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd


def whole_groups(batches: Iterator[pd.DataFrame], key: list[str]) -> Iterator[pd.DataFrame]:
    """Each run of rows with one ``key`` in a partition sorted by it; memory holds one batch and one run."""
    rest: pd.DataFrame | None = None
    for batch in batches:
        batch = batch if rest is None or not len(rest) else pd.concat([rest, batch], ignore_index=True)
        changed = np.zeros(max(0, len(batch) - 1), bool)
        for column in key:
            values = batch[column].to_numpy()
            changed |= values[1:] != values[:-1]
        cuts = [0, *(np.flatnonzero(changed) + 1)]
        for a, b in zip(cuts, cuts[1:], strict=False):
            yield batch.iloc[a:b]
        rest = batch.iloc[cuts[-1] :]
    if rest is not None and len(rest):
        yield rest

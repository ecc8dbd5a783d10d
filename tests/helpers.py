import math

import numpy as np
import pandas as pd


def normalise(df: pd.DataFrame, digits: int = 6) -> list[tuple]:
    """Rows as sorted tuples, floats rounded, NaN and null made comparable."""
    rows = []
    for rec in df.itertuples(index=False):
        row = []
        for v in rec:
            if isinstance(v, np.generic):
                v = v.item()
            if v is None or v is pd.NA or v is pd.NaT or (isinstance(v, float) and math.isnan(v)):
                row.append(("~",))
            elif isinstance(v, float):
                row.append(round(v, digits) + 0.0)
            elif hasattr(v, "isoformat"):
                row.append(pd.Timestamp(v).isoformat())
            else:
                row.append(v)
        rows.append(tuple(row))
    return sorted(rows, key=repr)


def assert_same_rows(got: pd.DataFrame, expected: pd.DataFrame, digits: int = 6) -> None:
    assert list(got.columns) == list(expected.columns)
    a, b = normalise(got, digits), normalise(expected[got.columns], digits)
    assert len(a) == len(b)
    for x, y in zip(a, b):
        for u, v in zip(x, y):
            if isinstance(u, float) and isinstance(v, float):
                assert abs(u - v) <= 1e-6 * max(1.0, abs(v)), (x, y)
            else:
                assert u == v, (x, y)

import glob
import math
import os

import duckdb


def duck(data_dir: str):
    con = duckdb.connect()
    for p in glob.glob(os.path.join(data_dir, "*.parquet")):
        name = os.path.basename(p)[: -len(".parquet")]
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM '{p}'")
    return con


def rows_equal(got, expected, rel=1e-9):
    """Compare two row lists as multisets, floats within a relative tolerance."""
    if len(got) != len(expected):
        return False, f"{len(got)} rows vs {len(expected)}"

    def norm(r):
        return tuple(("f", round(v, 6)) if isinstance(v, float) else v for v in r)

    g = sorted(got, key=lambda r: repr(norm(r)))
    e = sorted(expected, key=lambda r: repr(norm(r)))
    for a, b in zip(g, e):
        if len(a) != len(b):
            return False, f"width {a} vs {b}"
        for x, y in zip(a, b):
            if isinstance(x, float) or isinstance(y, float):
                if x is None or y is None:
                    if x is not y:
                        return False, f"{a} vs {b}"
                elif not math.isclose(float(x), float(y), rel_tol=rel, abs_tol=1e-6):
                    return False, f"{a} vs {b}"
            elif x != y:
                return False, f"{a} vs {b}"
    return True, ""

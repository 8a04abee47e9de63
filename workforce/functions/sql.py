"""SQL text fragments for the plain-SQL statement of each result.

Those statements are written for an embedded engine whose decimal division
and average return doubles; these fragments keep such figures exact.
"""


def avg6(x: str) -> str:
    """Mean of a non-negative decimal column at six decimals, half up."""
    return (f"CAST(CAST((2 * CAST(SUM({x}) * 1000000 AS HUGEINT) + COUNT({x})) "
            f"// (2 * COUNT({x})) AS DECIMAL(38,0)) * 0.000001 AS DECIMAL(38,6))")

"""Column-name normalisation for raw extracts."""

from __future__ import annotations

from pyspark.sql import DataFrame


def normalize_name(name: str) -> str:
    """Strip, lower-case, and turn each space and each hyphen into ``_``.

    Nothing else changes: camelCase is not split and repeated separators are
    not merged, so ``" Loan-Amount "`` gives ``loan_amount`` and ``"A - B"``
    gives ``a___b``.
    """
    return name.strip().lower().replace(" ", "_").replace("-", "_")


def normalize_columns(df: DataFrame) -> DataFrame:
    """Rename every column with :func:`normalize_name`.

    Raises ``ValueError`` when two columns would end up with the same name,
    instead of producing an ambiguous frame.
    """
    names = [normalize_name(c) for c in df.columns]
    seen: dict[str, str] = {}
    for original, new in zip(df.columns, names):
        if new in seen:
            raise ValueError(
                f"columns {seen[new]!r} and {original!r} both normalise to {new!r}"
            )
        seen[new] = original
    return df.toDF(*names)

"""Text normalization for tolerant matching of song and artist spellings.

Spark has no Unicode normalization function, so the normalization is a small
Arrow-batched Python helper, applied only to distinct spellings. The module is
registered for pickling by value, so executors need no copy of this package to
run it.
"""

from __future__ import annotations

import sys
import unicodedata

import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

cloudpickle.register_pickle_by_value(sys.modules[__name__])


def normalize_spelling(value: str | None) -> str | None:
    """Unicode NFC, then leading and trailing white space removed, then full lower-casing."""
    if value is None:
        return None
    return unicodedata.normalize("NFC", value).strip().lower()


def _normalize_series(s: pd.Series) -> pd.Series:
    return s.map(normalize_spelling)


normalize_text = F.pandas_udf(_normalize_series, StringType())

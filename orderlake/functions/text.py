"""Product-name normalisation.

Unicode NFC has no built-in Spark expression, so normalisation is an
Arrow-batched pandas UDF; callers apply it to distinct names only.
"""

from __future__ import annotations

import re
import unicodedata

import pandas as pd
from pyspark.sql import functions as F
from pyspark.sql import types as T

_INNER_SPACE = re.compile(r"\s+")


def normalize_name(name: str | None) -> str | None:
    """NFC, Unicode lower case, trimmed, inner white-space runs as one space."""
    if name is None:
        return None
    folded = unicodedata.normalize("NFC", name).lower()
    return _INNER_SPACE.sub(" ", folded.strip())


@F.pandas_udf(T.StringType())
def normalized_name(names: pd.Series) -> pd.Series:
    """``normalize_name`` over a batch of names."""
    return names.map(normalize_name, na_action="ignore")

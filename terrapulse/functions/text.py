"""Text normalization that Spark has no built-in for (Unicode NFKC and case folding)."""

from __future__ import annotations

import unicodedata

import pandas as pd
from pyspark.sql.functions import pandas_udf
from pyspark.sql.types import StringType

from terrapulse.functions import ship_with_tasks


def normalize_text(text: str | None) -> str | None:
    """NFKC form, case-folded, outer white space removed and inner runs collapsed to one space."""
    if text is None:
        return None
    return " ".join(unicodedata.normalize("NFKC", text).casefold().split())


@pandas_udf(StringType())
def normalize_location(texts: pd.Series) -> pd.Series:
    """Vectorized ``normalize_text`` over an Arrow batch."""
    return texts.map(normalize_text)


ship_with_tasks(__name__)

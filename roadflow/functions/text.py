"""Text helpers."""

from __future__ import annotations

import re
import unicodedata

import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

# Closing value the incident feed uses for an incident that is still open,
# once spaces are removed ("SIN CERRAR" means "not closed").
OPEN_MARK = "SINCERRAR"


def strip_spaces(c: Column | str) -> Column:
    """Remove every space and line feed, also inside the value."""
    return F.translate(F.col(c) if isinstance(c, str) else c, " \n", "")


def tok(c: Column | str, i: int) -> Column:
    """Token ``i`` (0-based) of ``c`` split on single spaces; null when missing."""
    col = F.col(c) if isinstance(c, str) else c
    return F.get(F.split(col, " "), i)


def is_closed_text(c: Column | str) -> Column:
    """True for any closing value other than the open mark; a null value is open."""
    s = strip_spaces(c)
    return F.coalesce(s != F.lit(OPEN_MARK), F.lit(False))


#: Accents, which follow their letter in decomposed text, and white space.
_MARKS = re.compile(r"[\u0300-\u036f\s]+")


@F.pandas_udf(T.StringType())
def bare_letters(texts: pd.Series) -> pd.Series:
    """Lower-case texts without accents and white space, so that names can be found in them."""
    return texts.map(lambda x: _MARKS.sub("", unicodedata.normalize("NFD", x.lower())), na_action="ignore")

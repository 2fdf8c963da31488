"""One common form for identifiers that people and systems spell differently."""

from __future__ import annotations

import string
import unicodedata

import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

#: Hyphens and dashes from U+2010 to U+2015, and the minus sign.
_DASHES = "\u2010\u2011\u2012\u2013\u2014\u2015\u2212"
_OUTER_SPACE = " \t\r\n"


@F.pandas_udf(StringType())
def _decomposed(texts: pd.Series) -> pd.Series:
    return texts.map(lambda text: unicodedata.normalize("NFKD", text), na_action="ignore")


def common_identifier(c: Column | str) -> Column:
    """``c`` without differences of case (a to z), outer white space, kinds of dash and compatible characters.

    Full-width characters become plain ones and a no-break space becomes a space. The result for a result is the same
    again; NULL stays NULL. Only values beyond ASCII pass through Python, since Spark has no function for the
    Unicode decomposition.
    """
    c = F.col(c) if isinstance(c, str) else c
    beyond_ascii = c.rlike(r"[^\x00-\x7F]")
    plain = F.coalesce(_decomposed(F.when(beyond_ascii, c)), c)
    dashed = F.translate(plain, _DASHES, "-" * len(_DASHES))
    return F.translate(F.btrim(dashed, F.lit(_OUTER_SPACE)), string.ascii_lowercase, string.ascii_uppercase)

"""Claims whose ids are replaced by pseudonyms that only the holder of a secret can retrace."""

from __future__ import annotations

import base64
import hashlib
import hmac

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Columns that name an invoice, visit, line, member or card, and the kind of thing they name.
IDENTIFIERS = {"invoiceid": "invoice", "encounter_id": "encounter", "invoice_linesid": "line", "encountersid": "encounter",
               "encounter_code": "encounter code", "member_id": "member", "parquetsid": "card"}


def pseudonymize(claims: DataFrame, secret: str, identifiers: dict[str, str] | None = None) -> DataFrame:
    """``claims`` with a keyed hash (HMAC-SHA-256) in place of every identifier; null stays null.

    Equal ids of one kind get equal pseudonyms: 128 bits of the hash, as 22
    characters of URL-safe base64, since pseudonyms do not compress and make
    up most of the table.  The key is no part of the
    query plan, so it appears neither in logs nor in Spark's event history.
    """
    if not secret:
        raise ValueError("pseudonyms need a secret")
    kinds = IDENTIFIERS if identifiers is None else identifiers

    def column(name: str, kind: str):
        key = hmac.digest(secret.encode(), kind.encode(), "sha256")

        @F.pandas_udf("string")
        def pseudonym(values: pd.Series) -> pd.Series:
            known = {v: base64.urlsafe_b64encode(hmac.new(key, v.encode(), hashlib.sha256).digest()[:16])[:22].decode()
                     for v in values.dropna().unique()}
            return values.map(known)

        return pseudonym(F.col(name).cast("string")).alias(name)

    return claims.select(*[column(c, kinds[c]) if c in kinds else F.col(c) for c in claims.columns])

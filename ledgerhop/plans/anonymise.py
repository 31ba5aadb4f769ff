"""Copies of a table set for trials, without the personal texts in it."""

from __future__ import annotations

import secrets

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerhop.plans.copies import read_table_set, write_table_set
from ledgerhop.session import new_run_folder
from ledgerhop.sources.store import counts_of
from ledgerhop.sources.tables import load_table_set

PERSONAL = {
    "llx_societe": ("nom", "name_alias", "address", "phone", "email", "tva_intra"),
    "llx_user": ("login", "lastname", "firstname", "email"),
    "llx_ticket": ("subject", "message", "origin_ip", "extraparams"),
    "llx_facture": ("note_public",),
}

LENGTH = 20     # characters of a replacement, 120 bits; the narrowest personal column holds them
BLOCK = 64      # bytes of a SHA-256 block


def replacement(text: Column, column: str, secret: bytes) -> Column:
    """A text that stands for another one in a column: the first characters of its HMAC-SHA-256 in Base64.

    Equal texts have equal replacements, different texts different ones, and nobody can
    compute them without the secret.  NULL stays NULL.
    """
    key = secret.ljust(BLOCK, b"\0")
    inner, outer = (F.lit(bytes(x ^ pad for x in key)) for pad in (0x36, 0x5C))
    message = F.concat(inner, F.lit(f"{column}:".encode()), text.cast("binary"))
    return F.substring(F.base64(F.unhex(F.sha2(F.concat(outer, F.unhex(F.sha2(message, 256))), 256))), 1, LENGTH)


def anonymised_copy(spark: SparkSession, tables: dict[str, DataFrame], secret: bytes, folder: str,
                    personal: dict[str, tuple[str, ...]] = PERSONAL) -> dict[str, DataFrame]:
    """Copy all tables to ``folder`` with their ``personal`` columns replaced, compare row counts, and read the copy back.

    ``secret`` has 16 to 64 bytes and is not stored with the copy.  It is part of the
    query plan while the copy runs, so keep Spark's event logs as safe as the source.
    """
    if not 16 <= len(secret) <= BLOCK:
        raise ValueError("the secret must have 16 to 64 bytes")

    def without_names(name: str, df: DataFrame) -> DataFrame:
        hidden = set(personal.get(name, ()))
        return df.select(*[replacement(F.col(c), f"{name}.{c}", secret).alias(c) if c in hidden else F.col(c) for c in df.columns])

    write_table_set({name: without_names(name, df) for name, df in tables.items()}, folder)
    copy = read_table_set(spark, folder, tables)
    if counts_of(copy) != counts_of(tables):
        raise RuntimeError("the copy does not hold as many rows as its source")
    return copy


def third_parties_without_names(spark: SparkSession, root: str) -> DataFrame:
    """The third parties of an anonymised copy made with a secret that nobody keeps."""
    return anonymised_copy(spark, load_table_set(spark, root), secrets.token_bytes(32), new_run_folder(spark, "anonymised"))["llx_societe"]

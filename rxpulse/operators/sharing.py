"""A copy of the messages that can be shared without naming people."""

from __future__ import annotations

import hashlib
import hmac

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

HANDLE = r"@[A-Za-z0-9_]{5,}"
# 9 to 15 digits, neighbours at most one space or hyphen apart, not part of a longer run.
PHONE = r"\+?(?<![0-9]|[0-9][ -])[0-9](?:[ -]?[0-9]){8,14}(?![ -]?[0-9])"


def without_contacts(message: Column) -> Column:
    """Text with user handles, then phone numbers, replaced by fixed words."""
    return F.regexp_replace(F.regexp_replace(message, HANDLE, "@user"), PHONE, "[phone]")


def pseudonym(secret: str):
    """A column function giving each number a stable key that cannot be computed without ``secret``.

    The secret travels inside the function, not as a literal, so that it shows
    up in no query plan and no event log.
    """
    key = secret.encode("utf-8")

    @F.pandas_udf("string")
    def keyed(ids):
        return ids.map(lambda i: hmac.new(key, str(i).encode("ascii"), hashlib.sha256).hexdigest(), na_action="ignore")

    return keyed


def pseudonymised(posts: DataFrame, secret: str) -> DataFrame:
    """Messages with keys for senders and without handles and phone numbers; a channel's own posts have no sender."""
    # As text: numbers with gaps would reach pandas as inexact floats.
    person = F.when(~F.col("sender_id").eqNullSafe(F.col("chat_id")), F.col("sender_id").cast("string"))
    return posts.select("id", "channel_name", "message_date", "has_media", "media_type",
                        pseudonym(secret)(person).alias("sender_key"), without_contacts(F.col("message_text")).alias("message_text"))
